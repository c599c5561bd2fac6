WITH free_flow AS (
    SELECT segment, list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS free_speed
    FROM named WHERE speed IS NOT NULL GROUP BY segment
)
SELECT nama_ruas, clock_hour::DATE AS reading_date, sum(flow)::BIGINT AS total_vehicles,
       sum(flow * greatest(1 / greatest(speed, 5) - 1 / greatest(free_speed, 5), 0)) AS lost_vehicle_hours,
       lost_vehicle_hours * 3600 / nullif(total_vehicles, 0) AS lost_seconds_per_km
FROM flow_points JOIN free_flow USING (segment) JOIN members USING (segment)
GROUP BY 1, 2
