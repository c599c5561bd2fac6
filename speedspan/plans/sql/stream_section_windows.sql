SELECT nama_ruas, window_start, count(*) AS readings, count(*) FILTER (exceeds) AS exceeding, avg(speed) AS mean_speed
FROM (SELECT segment, exceeds, speed, slot - to_minutes(unnest([0, 5, 10])) AS window_start FROM punctual)
JOIN members USING (segment)
GROUP BY ALL
