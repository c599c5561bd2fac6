SELECT segment AS nama_segment, readings, avg(mean) AS mean_speed,
       if(abs(regr_slope(mean, -week_no)) < 1e-9, 0, regr_slope(mean, -week_no)) AS slope
FROM (SELECT segment, week_no, count(*) AS readings, avg(week_speed) AS mean
      FROM (SELECT segment, unnest(range(1, 13)) AS week_no, unnest(weeks) AS week_speed
            FROM named WHERE len(usable_weeks) = 12)
      GROUP BY ALL)
GROUP BY segment, readings
