SELECT segment AS nama_segment, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY segment ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT segment, received_at FROM named)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 30 MINUTE
