SELECT reading_id, segment AS nama_segment, moment AS reading_time, count(*) OVER recent AS window_readings,
       avg(speed) OVER recent AS mean_speed, min(speed) OVER recent AS min_speed
FROM timed
WHERE speed IS NOT NULL
WINDOW recent AS (PARTITION BY segment ORDER BY moment RANGE INTERVAL 1799 SECOND PRECEDING)
