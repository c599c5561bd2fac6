SELECT ['section_day', 'section', 'day', 'network'][grouping(nama_ruas, reading_date) + 1] AS grain,
       nama_ruas, reading_date, count(DISTINCT reading_id) AS readings,
       count(DISTINCT reading_id) FILTER (exceeds) AS exceeding,
       count(DISTINCT segment) FILTER (exceeds) AS exceeding_segments,
       epoch(max(moment) FILTER (exceeds) - min(moment) FILTER (exceeds)) / 60 AS span_minutes
FROM (SELECT *, moment::DATE AS reading_date FROM timed JOIN members USING (segment))
GROUP BY CUBE (nama_ruas, reading_date)
HAVING readings > 0
