SELECT segment AS nama_segment, week_time AS history_time, first(week_speed ORDER BY reading_id DESC, week_no) AS speed,
       count(*) AS entries, count(DISTINCT week_speed) > 1 AS conflicting
FROM week_entries
GROUP BY ALL
