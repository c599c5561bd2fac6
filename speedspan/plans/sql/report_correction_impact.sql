WITH counted AS (
    SELECT segment, moment, CASE WHEN arg_max(exceeds, reading_id) THEN moment END AS standing
    FROM timed WHERE segment IN (SELECT nama_segmen FROM segment_sections)
    GROUP BY segment, moment HAVING bool_or(exceeds)
)
SELECT segment AS nama_segment,
       strftime(min(moment), '%H:%M') AS waktu, epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50,
       strftime(min(standing), '%H:%M') AS corrected_waktu,
       epoch(max(standing) - min(standing)) / 60 AS corrected_minutes,
       count(*) - count(standing) AS withdrawn_times
FROM counted
GROUP BY segment
HAVING withdrawn_times > 0
