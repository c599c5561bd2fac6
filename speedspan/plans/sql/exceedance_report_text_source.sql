SELECT segment AS nama_segment, strftime(min(moment), '%H:%M') AS waktu,
       epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50
FROM uploads
WHERE figures[14] >= 50 AND segment IN (SELECT nama_segmen FROM segment_sections)
GROUP BY segment
