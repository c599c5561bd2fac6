SELECT threshold, segment AS nama_segment, strftime(min(moment), '%H:%M') AS waktu,
       epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50, count(*) AS readings
FROM (SELECT *, unnest([30, 40, 50, 60, 70, 80]) AS threshold FROM once)
WHERE (isnan(rata2_prosen_kec) OR rata2_prosen_kec >= threshold)
  AND segment IN (SELECT nama_segmen FROM segment_sections)
GROUP BY threshold, segment
