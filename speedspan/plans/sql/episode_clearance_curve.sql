WITH episodes AS (
    SELECT segment, max(slot) + INTERVAL 5 MINUTE AS slot, 5 * count(*) AS episode_minutes
    FROM exceeding_slots GROUP BY segment, episode
), lengths AS (
    SELECT nama_ruas, episode_minutes,
           (sum(count(*)) OVER (PARTITION BY nama_ruas ORDER BY episode_minutes DESC))::BIGINT AS at_risk,
           count(seen) AS cleared, count(*) - count(seen) AS censored
    FROM episodes
    LEFT JOIN (SELECT DISTINCT segment, slot, true AS seen FROM timed) USING (segment, slot)
    JOIN members USING (segment)
    GROUP BY nama_ruas, episode_minutes
)
SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY nama_ruas ORDER BY episode_minutes) AS still_running
FROM lengths
