WITH loads AS (
    SELECT segment, date_trunc('week', received_at)::DATE AS monday, min(moment) AS low, max(moment) AS high
    FROM reported GROUP BY ALL
), states AS (
    SELECT segment, monday, min(low) OVER so_far AS min_time, max(high) OVER so_far AS max_time
    FROM loads WINDOW so_far AS (PARTITION BY segment ORDER BY monday)
)
SELECT segment AS nama_segment, min_time, max_time, strftime(min_time, '%H:%M') AS waktu,
       epoch(max_time - min_time) / 60 AS durasi_diatas_50, min(monday) AS changed_week
FROM states
GROUP BY segment, min_time, max_time
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY min(monday) DESC) = 1
