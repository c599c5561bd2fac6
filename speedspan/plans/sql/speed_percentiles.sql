SELECT segment AS nama_segment, readings, speeds[(5 * readings + 99) // 100] AS p05,
       speeds[(50 * readings + 99) // 100] AS p50, speeds[(85 * readings + 99) // 100] AS p85,
       p85 / nullif(p05, 0) AS planning_index
FROM (SELECT segment, count(*) AS readings, list(speed ORDER BY speed) AS speeds
      FROM named WHERE speed IS NOT NULL GROUP BY segment)
