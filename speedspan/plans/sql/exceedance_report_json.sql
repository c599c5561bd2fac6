SELECT segment AS nama_segment, min(moment) AS waktu, max(moment) AS max_time,
       epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50
FROM reported
GROUP BY segment
