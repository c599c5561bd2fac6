WITH target AS (
    SELECT * FROM timed QUALIFY reading_id = max(reading_id) OVER (PARTITION BY segment, moment)
), changes AS (
    SELECT * FROM uploads WHERE segment <> '' AND moment IS NOT NULL
    QUALIFY staged_id = max(staged_id) OVER (PARTITION BY segment, moment)
)
SELECT segment AS nama_segment, moment AS reading_time,
       if(staged_id IS NULL, kec_saat_ini, figures[1]) AS kec_saat_ini,
       if(staged_id IS NULL, rata2_prosen_kec, figures[14]) AS rata2_prosen_kec,
       CASE WHEN reading_id IS NULL THEN 'inserted' WHEN staged_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome,
       reading_id, staged_id
FROM target FULL JOIN changes USING (segment, moment)
