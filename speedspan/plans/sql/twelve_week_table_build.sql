WITH history AS (
    SELECT segment, time_bucket(INTERVAL 5 MINUTE, week_time) AS slot, week_speed
    FROM (SELECT reading_id, segment, week_no, week_time, week_speed FROM week_entries
          UNION ALL SELECT reading_id, segment, 0, moment, speed FROM timed WHERE speed IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY segment, slot ORDER BY reading_id DESC, week_no) = 1
), wanted AS (
    SELECT staged_id, segment, week_no, time_bucket(INTERVAL 5 MINUTE, moment) - to_weeks(week_no) AS slot
    FROM (SELECT *, unnest(range(1, 13))::INT AS week_no FROM uploads WHERE segment <> '' AND moment IS NOT NULL)
), found AS (
    SELECT staged_id, segment, list(strftime(slot, '%-m/%-d/%Y %-I%M%S %p') ORDER BY week_no) AS times,
           list(week_speed ORDER BY week_no) AS speeds, count(week_speed)::INT AS weeks_found, sum(week_speed) AS total
    FROM wanted LEFT JOIN history USING (segment, slot) GROUP BY ALL
)
SELECT staged_id, segment AS nama_segment, kec_saat_ini, waktu_saat_ini,
       times[1] AS waktu_minggu_1, times[2] AS waktu_minggu_2, times[3] AS waktu_minggu_3,
       times[4] AS waktu_minggu_4, times[5] AS waktu_minggu_5, times[6] AS waktu_minggu_6,
       times[7] AS waktu_minggu_7, times[8] AS waktu_minggu_8, times[9] AS waktu_minggu_9,
       times[10] AS waktu_minggu_10, times[11] AS waktu_minggu_11, times[12] AS waktu_minggu_12,
       speeds[1] AS kec_1, speeds[2] AS kec_2, speeds[3] AS kec_3,
       speeds[4] AS kec_4, speeds[5] AS kec_5, speeds[6] AS kec_6,
       speeds[7] AS kec_7, speeds[8] AS kec_8, speeds[9] AS kec_9,
       speeds[10] AS kec_10, speeds[11] AS kec_11, speeds[12] AS kec_12,
       weeks_found, CASE WHEN weeks_found = 12 THEN total / 12 END AS avg_kec
FROM found JOIN staged_readings USING (staged_id)
