WITH witnesses AS (
    SELECT segment, moment AS week_time, speed FROM timed
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY segment, moment)
)
SELECT segment AS nama_segment, week_no, count(*) AS claims, count(speed) AS checked,
       count(*) FILTER (speed <> week_speed) AS mismatched, max(abs(speed - week_speed)) AS largest_gap
FROM week_entries LEFT JOIN witnesses USING (segment, week_time)
WHERE moment IS NOT NULL
GROUP BY ALL
