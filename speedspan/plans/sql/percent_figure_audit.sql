SELECT segment AS nama_segment, count(*) AS readings, avg(rata2_prosen_kec - slowdown) AS mean_gap,
       max(abs(rata2_prosen_kec - slowdown)) AS largest_gap, count(*) FILTER (exceeds <> (slowdown >= 50)) AS disputed
FROM (SELECT *, 100 * (1 - speed / avg_kec) AS slowdown FROM named)
WHERE speed IS NOT NULL AND len(usable_weeks) = 12 AND avg_kec > 0 AND isfinite(rata2_prosen_kec)
GROUP BY segment
