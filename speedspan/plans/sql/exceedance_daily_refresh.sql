SELECT segment AS nama_segment, moment::DATE AS reading_date, strftime(min(moment), '%H:%M') AS waktu,
       epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50, count(*) AS readings,
       count(*) FILTER (received_at::DATE > moment::DATE) AS late_readings
FROM reported
WHERE segment <> '' AND moment IS NOT NULL
GROUP BY segment, moment::DATE
