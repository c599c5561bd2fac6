SELECT nama_ruas, day_of_week, hour_of_day, count(*) AS segment_count, sum(readings)::BIGINT AS readings,
       avg(mean_speed) AS mean_speed, avg(exceeding_share) AS exceeding_share
FROM (SELECT segment, isodow(moment)::INT AS day_of_week, hour(moment)::INT AS hour_of_day, count(*) AS readings,
             avg(speed) AS mean_speed, avg(exceeds::INT) AS exceeding_share
      FROM timed WHERE speed IS NOT NULL GROUP BY ALL)
JOIN members USING (segment)
GROUP BY ALL
