SELECT segment AS nama_segment, isodow(moment)::INT AS day_of_week, hour(moment)::INT AS hour_of_day,
       count(DISTINCT moment::DATE) AS observed_days, count(DISTINCT moment::DATE) FILTER (exceeds) AS exceeding_days,
       exceeding_days / observed_days AS recurrence, max(moment::DATE) FILTER (exceeds) AS last_date
FROM timed
GROUP BY 1, 2, 3
HAVING exceeding_days >= 2
