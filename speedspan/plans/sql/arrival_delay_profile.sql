SELECT received_at::DATE AS received_date, count(*) AS readings,
       count(*) FILTER (delay IS NULL) AS unreadable, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay BETWEEN 0 AND 300) AS prompt, count(*) FILTER (delay BETWEEN 301 AND 7200) AS late,
       count(*) FILTER (delay > 7200) AS very_late,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (SELECT received_at, epoch(date_trunc('second', received_at) - moment)::BIGINT AS delay FROM once)
GROUP BY 1
