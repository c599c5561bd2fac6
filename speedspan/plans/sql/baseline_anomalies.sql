WITH in_tenths AS (
    SELECT reading_id, segment, round(speed::VARCHAR::DECIMAL(30, 20) * 10)::DOUBLE AS now,
           list_transform(usable_weeks, lambda week: round(week::VARCHAR::DECIMAL(30, 20) * 10)::DOUBLE) AS past
    FROM once WHERE speed IS NOT NULL AND len(usable_weeks) >= 8
), measured AS (
    SELECT *, greatest(list_median(list_transform(past, lambda week: abs(week - middle))), 10) AS deviation
    FROM (SELECT *, list_median(past) AS middle FROM in_tenths)
)
SELECT reading_id, segment AS nama_segment, now / 10 AS speed, middle / 10 AS median_speed,
       deviation / 10 AS spread, (now - middle) / deviation AS score
FROM measured
WHERE abs(now - middle) > 6 * deviation
