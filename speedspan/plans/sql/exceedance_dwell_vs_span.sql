WITH kept AS (
    SELECT segment, moment, exceeds FROM timed QUALIFY reading_id = max(reading_id) OVER (PARTITION BY segment, moment)
), held AS (
    SELECT *, least(300, epoch(lead(moment) OVER (PARTITION BY segment ORDER BY moment) - moment)) AS lasts,
           min(moment) FILTER (exceeds) OVER same_day AS earliest, max(moment) FILTER (exceeds) OVER same_day AS latest
    FROM kept WINDOW same_day AS (PARTITION BY segment, moment::DATE)
)
SELECT segment AS nama_segment, moment::DATE AS reading_date, sum(lasts) FILTER (exceeds) / 60 AS dwell_minutes,
       epoch(latest - earliest) / 60 AS span_minutes, count(*) FILTER (NOT exceeds) AS dips
FROM held
WHERE moment BETWEEN earliest AND latest
GROUP BY ALL
