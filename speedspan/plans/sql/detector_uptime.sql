WITH marks AS (
    SELECT * FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, starts_at), ends_at, INTERVAL 5 MINUTE)) AS slot
        FROM polling_schedule WHERE nama_ruas IS NOT NULL AND starts_at < ends_at
    ) WHERE slot >= starts_at AND slot <= (SELECT max(received_at) FROM speed_readings)
), planned AS (
    SELECT nama_ruas, slot FROM marks WHERE entry_kind = 'poll'
    EXCEPT SELECT nama_ruas, slot FROM marks WHERE entry_kind = 'pause'
), heard AS (
    SELECT segment, slot, bool_or(moment = slot) AS on_mark FROM timed
    WHERE abs(epoch(date_trunc('second', received_at) - moment)) <= 7 * 86400 GROUP BY ALL
), habits AS (
    SELECT segment, avg(on_mark::INT) < 0.5 OR count(*) > 144 * count(DISTINCT slot::DATE) AS unasked
    FROM heard GROUP BY ALL
), polls AS (
    SELECT * FROM planned
    UNION ALL
    SELECT nama_ruas, slot FROM heard JOIN habits USING (segment) JOIN members USING (segment)
    WHERE nama_ruas NOT IN (SELECT nama_ruas FROM planned)
    GROUP BY ALL HAVING count(*) > 1 OR NOT bool_and(unasked)
)
SELECT nama_ruas, date_trunc('week', slot)::DATE AS week_start, segment AS nama_segment, count(*) AS polled_slots,
       count(speed) AS answered_slots, count(speed) / count(*) AS uptime
FROM polls JOIN members USING (nama_ruas) LEFT JOIN slot_speeds USING (segment, slot)
GROUP BY ALL
