WITH gaps AS (
    SELECT *, epoch(lead(slot) OVER series - slot)::BIGINT // 300 AS width, lead(speed) OVER series AS next_speed
    FROM slot_speeds WINDOW series AS (PARTITION BY segment ORDER BY slot)
)
SELECT segment AS nama_segment, slot AS slot_start, speed, false AS interpolated FROM slot_speeds
UNION ALL
SELECT segment, slot + INTERVAL 5 MINUTE * step, speed + (next_speed - speed) * step / width, true
FROM (SELECT *, unnest(range(1, width)) AS step FROM gaps WHERE width <= 6)
