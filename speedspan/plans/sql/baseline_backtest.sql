SELECT nama_ruas, baseline, count(*) AS readings, avg(abs(expected - speed)) AS mean_abs_error,
       sqrt(avg((expected - speed) ^ 2)) AS rms_error
FROM (SELECT segment, speed, unnest(['mean_12', 'median_12', 'mean_4', 'last_week']) AS baseline,
             unnest([avg_kec, list_median(weeks), list_avg(weeks[1:4]), kec_1]) AS expected
      FROM named WHERE speed IS NOT NULL AND len(usable_weeks) = 12)
JOIN members USING (segment)
GROUP BY ALL
