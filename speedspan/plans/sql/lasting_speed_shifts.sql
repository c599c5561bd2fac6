WITH weekly AS (
    SELECT segment, date_trunc('week', week_time)::DATE AS monday, avg(week_speed) AS speed
    FROM (SELECT DISTINCT segment, week_time, week_speed FROM week_entries) GROUP BY ALL
), sides AS (
    SELECT segment, split.monday, weekly.monday < split.monday AS is_before, count(*) AS weeks,
           avg(weekly.speed) AS speed, var_pop(weekly.speed) * count(*) AS error
    FROM weekly split JOIN weekly USING (segment) GROUP BY ALL
), best AS (
    SELECT segment AS nama_segment, monday AS shift_week, max(speed) FILTER (is_before) AS speed_before,
           max(speed) FILTER (NOT is_before) AS speed_after, sum(weeks)::BIGINT AS weeks_seen
    FROM sides WHERE weeks >= 3 GROUP BY segment, monday HAVING count(*) = 2
    QUALIFY sum(error) <= min(sum(error)) OVER (PARTITION BY segment) + 1e-6
)
SELECT * FROM best
QUALIFY shift_week = min(shift_week) OVER (PARTITION BY nama_segment)
    AND abs(speed_after - speed_before) > 0.1 * speed_before
