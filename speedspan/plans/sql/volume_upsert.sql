WITH both_sources AS (
    SELECT *, vehicles AS original_vehicles FROM counts
    UNION ALL BY NAME
    SELECT nama_segmen, hour_start, vehicle_class, vehicles FROM volume_entries WHERE problem IS NULL
)
SELECT nama_segmen, date_trunc('hour', hour_start) AS hour_start, vehicle_class, max(vehicles) AS vehicles,
       max(original_vehicles) AS original_vehicles,
       CASE WHEN count(original_vehicles) = 0 THEN 'inserted'
            WHEN max(vehicles) > max(original_vehicles) THEN 'raised'
            ELSE 'kept' END AS outcome
FROM both_sources
GROUP BY 1, 2, 3
