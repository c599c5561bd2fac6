SELECT segment AS nama_segmen, clock_hour::DATE AS count_date, count(*) AS counted_hours,
       sum(flow)::BIGINT AS total_vehicles, first(clock_hour ORDER BY flow DESC, clock_hour) AS peak_hour,
       max(flow) AS peak_vehicles, sum(heavy) / nullif(sum(flow), 0) AS heavy_share
FROM flows
GROUP BY ALL
