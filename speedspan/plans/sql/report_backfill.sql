SELECT '50_percent_speed_' || strftime(run, '%Y-%m-%d') || '_00-00-00.csv' AS file_name,
       segment AS nama_segment, strftime(min(moment), '%H:%M') AS waktu,
       epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50
FROM reported
JOIN (SELECT DISTINCT received_at::DATE + 1 AS run FROM speed_readings) ON received_at < run
GROUP BY run, segment
