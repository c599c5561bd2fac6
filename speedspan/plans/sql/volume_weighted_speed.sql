SELECT nama_ruas, clock_hour::DATE AS reading_date, count(*) AS segment_hours, sum(flow)::BIGINT AS total_vehicles,
       sum(speed * flow) / nullif(sum(flow), 0) AS weighted_speed, avg(speed) AS plain_speed
FROM flow_points JOIN members USING (segment)
GROUP BY ALL
