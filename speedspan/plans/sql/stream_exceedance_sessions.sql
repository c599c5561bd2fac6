WITH marked AS (
    SELECT segment, moment,
           coalesce(moment - lag(moment) OVER series > INTERVAL 15 MINUTE, true) AS opens
    FROM punctual WHERE exceeds WINDOW series AS (PARTITION BY segment ORDER BY moment)
)
SELECT segment AS nama_segment, min(moment) AS min_time, max(moment) AS max_time,
       epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50, count(*) AS readings
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY segment ORDER BY moment) AS session FROM marked)
GROUP BY segment, session
