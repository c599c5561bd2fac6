SELECT * FROM (
    SELECT *, nomor IS NULL OR nama_segmen IS NULL OR nama_ruas IS NULL AS missing_field,
           coalesce(nama_segmen LIKE ' %' OR nama_segmen LIKE '% ', false) AS padded_name,
           nama_segmen IS NOT NULL
               AND count(DISTINCT nama_ruas) OVER (PARTITION BY nama_segmen) > 1 AS several_sections,
           nomor IS NOT NULL AND count(DISTINCT nama_segmen) OVER (PARTITION BY nomor) > 1 AS shared_number
    FROM (SELECT nomor, nama_segmen, nama_ruas, count(*) AS copies FROM segment_sections GROUP BY ALL)
)
WHERE copies > 1 OR missing_field OR padded_name OR several_sections OR shared_number
