WITH kept AS (
    SELECT segment, slot, arg_max(kec_saat_ini, reading_id) AS speed
    FROM timed WHERE NOT isnan(kec_saat_ini) GROUP BY ALL
)
SELECT segment AS nama_segment, min(slot) AS start_slot, max(slot) AS end_slot, count(*) AS slots, speed
FROM (SELECT *, slot - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY segment, speed ORDER BY slot) AS run
      FROM kept)
GROUP BY segment, speed, run
HAVING count(*) >= 6
