SELECT nama_ruas, slot AS slot_start, count(*) AS reporting_segments, count(*) / listed AS coverage,
       CASE WHEN min(speed) = 0 THEN 0 ELSE count(*) / sum(1 / nullif(speed, 0)) END AS travel_speed,
       first(segment ORDER BY speed, segment) AS slowest_segment, min(speed) AS slowest_speed
FROM slot_speeds JOIN (SELECT *, count(*) OVER (PARTITION BY nama_ruas) AS listed FROM members) USING (segment)
GROUP BY nama_ruas, slot, listed
