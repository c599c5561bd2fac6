WITH RECURSIVE
-- Every row with its trimmed segment, its time (null if unreadable) and its twelve-week mean.
parsed AS NOT MATERIALIZED (
    SELECT *,
           trim(nama_segment, ' ') AS segment,
           CASE WHEN regexp_full_match(waktu_saat_ini, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])\d{4} [AaPp][Mm]')
                THEN try_strptime(regexp_replace(upper(waktu_saat_ini), '(\d\d)(\d\d) (.M)', ':\1:\2 \3'),
                                  '%m/%d/%Y %I:%M:%S %p') END AS moment,
           time_bucket(INTERVAL 5 MINUTE, moment) AS slot,
           coalesce(isnan(rata2_prosen_kec) OR rata2_prosen_kec >= 50, false) AS exceeds,
           CASE WHEN NOT isnan(kec_saat_ini) AND kec_saat_ini BETWEEN 0 AND 200 THEN kec_saat_ini END AS speed,
           [kec_1, kec_2, kec_3, kec_4, kec_5, kec_6, kec_7, kec_8, kec_9, kec_10, kec_11, kec_12] AS weeks,
           list_filter(weeks, lambda week: week BETWEEN 0 AND 200) AS usable_weeks,
           (kec_1 + kec_2 + kec_3 + kec_4 + kec_5 + kec_6
            + kec_7 + kec_8 + kec_9 + kec_10 + kec_11 + kec_12) / 12 AS avg_kec
    FROM speed_readings
),
once AS NOT MATERIALIZED (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
named AS NOT MATERIALIZED (SELECT * FROM once WHERE segment <> ''),
timed AS NOT MATERIALIZED (SELECT * FROM named WHERE moment IS NOT NULL),
punctual AS NOT MATERIALIZED (
    SELECT * FROM timed WHERE moment BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 2 HOUR
),
-- The readings that the report counts.
reported AS NOT MATERIALIZED (
    SELECT * FROM once WHERE exceeds AND segment IN (SELECT nama_segmen FROM segment_sections)
),
slot_speeds AS (
    SELECT segment, slot, arg_max(speed, reading_id) AS speed FROM timed WHERE speed IS NOT NULL GROUP BY ALL
),
-- Each exceeding slot with a value that is the same throughout its episode.
exceeding_slots AS (
    SELECT segment, slot,
           slot - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY segment ORDER BY slot) AS episode
    FROM (SELECT DISTINCT segment, slot FROM timed WHERE exceeds)
),
week_entries AS (
    SELECT reading_id, segment, moment, week_no, week_speed,
           try_strptime(regexp_replace(upper(week_text), '(\d\d)(\d\d) (.M)', ':\1:\2 \3'),
                        '%m/%d/%Y %I:%M:%S %p') AS week_time
    FROM (SELECT reading_id, segment, moment, unnest(range(1, 13))::INT AS week_no, unnest(weeks) AS week_speed,
                 unnest(list_value(*COLUMNS('waktu_minggu_'))) AS week_text
          FROM named)
    WHERE week_speed BETWEEN 0 AND 200 AND week_time IS NOT NULL
      AND regexp_full_match(week_text, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])\d{4} [AaPp][Mm]')
),
members AS (
    SELECT DISTINCT nama_segmen AS segment, nama_ruas FROM segment_sections
    WHERE nama_segmen IS NOT NULL AND nama_ruas IS NOT NULL
),
places AS (
    SELECT DISTINCT nama_segmen AS segment, nama_ruas, nomor FROM segment_sections
    WHERE nama_segmen IS NOT NULL AND nama_ruas IS NOT NULL AND nomor IS NOT NULL
),
cells AS (SELECT DISTINCT nama_ruas, nomor, slot FROM exceeding_slots JOIN places USING (segment)),
parents AS MATERIALIZED (
    SELECT child.nama_ruas, child.nomor, child.slot, parent.nomor AS parent_nomor, parent.slot AS parent_slot
    FROM (SELECT *, unnest([1, 2, 3]) AS choice, unnest([0, 1, 1]) AS onward, unnest([5, 5, 0]) AS back
          FROM cells) child
    JOIN cells parent ON parent.nama_ruas = child.nama_ruas AND parent.nomor = child.nomor::HUGEINT + onward
                     AND parent.slot = child.slot - to_minutes(back)
    QUALIFY row_number() OVER (PARTITION BY child.nama_ruas, child.nomor, child.slot ORDER BY choice) = 1
),
traced_cells(nama_ruas, nomor, slot_start, origin_nomor, origin_slot, hops) AS (
    SELECT nama_ruas, nomor, slot, nomor, slot, 0::BIGINT FROM cells ANTI JOIN parents USING (nama_ruas, nomor, slot)
    UNION ALL
    SELECT parents.nama_ruas, parents.nomor, parents.slot, origin_nomor, origin_slot, hops + 1
    FROM traced_cells JOIN parents
      ON parents.nama_ruas = traced_cells.nama_ruas AND parent_nomor = traced_cells.nomor AND parent_slot = slot_start
),
counts AS (
    SELECT DISTINCT * FROM volume_counts
    WHERE nama_segmen IS NOT NULL AND hour_start IS NOT NULL AND vehicle_class IS NOT NULL AND vehicles >= 0
),
flows AS (
    SELECT segment, clock_hour, sum(vehicles)::BIGINT AS flow,
           coalesce(sum(vehicles) FILTER (vehicle_class IN ('bus', 'truck')), 0) AS heavy
    FROM (SELECT nama_segmen AS segment, date_trunc('hour', hour_start) AS clock_hour, vehicle_class,
                 max(vehicles) AS vehicles
          FROM counts GROUP BY ALL)
    GROUP BY ALL
),
flow_points AS (
    SELECT * FROM flows JOIN (
        SELECT segment, date_trunc('hour', moment) AS clock_hour, avg(speed) AS speed
        FROM timed WHERE speed IS NOT NULL GROUP BY ALL
    ) USING (segment, clock_hour)
),
-- Uploads with their fourteen figures as a list: speed, twelve weeks, percent.
uploads AS (
    SELECT staged_id, trim(nama_segment, ' ') AS segment,
           CASE WHEN regexp_full_match(waktu_saat_ini, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])\d{4} [AaPp][Mm]')
                THEN try_strptime(regexp_replace(upper(waktu_saat_ini), '(\d\d)(\d\d) (.M)', ':\1:\2 \3'),
                                  '%m/%d/%Y %I:%M:%S %p') END AS moment,
           texts,
           list_transform(texts, lambda figure:
               CASE WHEN regexp_full_match(figure, ' *-?\d+(\.\d+)? *') THEN try_cast(figure AS DOUBLE) END) AS figures
    FROM (SELECT *, list_value(*COLUMNS('kec')) AS texts FROM staged_readings)
),
-- The lines of all raw files with their fields as a list; empty fields are null.
split_lines AS NOT MATERIALIZED (
    SELECT *, list_transform(raw_fields, lambda field: nullif(replace(field[:-2], '"', ''), '')) AS fields
    FROM (
        SELECT *, CASE kind WHEN 'report' THEN regexp_extract_all(content || ',', '(?:"[^"]*"|[^,])*,')
                            ELSE regexp_extract_all(content || ';', '(?:"[^"]*"|[^;])*;') END AS raw_fields
        FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS content
              FROM (SELECT 'relation' AS kind, * FROM relation_lines
                    UNION ALL BY NAME SELECT 'volume' AS kind, * FROM volume_lines
                    UNION ALL BY NAME SELECT 'report' AS kind, * FROM report_lines))
        WHERE content <> ''
    )
),
data_lines AS NOT MATERIALIZED (SELECT * FROM split_lines WHERE line_no > 1),
revisions AS (
    SELECT issued_on, file_name, line_no, fields[2] AS nama_segmen, fields[3] AS nama_ruas,
           CASE WHEN regexp_full_match(fields[1], '\d{1,18}') THEN fields[1]::BIGINT END AS nomor
    FROM data_lines WHERE kind = 'relation' AND fields[2] IS NOT NULL AND fields[3] IS NOT NULL
),
volume_entries AS (
    SELECT file_name, line_no, fields[1] AS nama_segmen,
           CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') END AS hour_start,
           fields[3] AS vehicle_class,
           CASE WHEN regexp_full_match(fields[4], '\d{1,9}') THEN fields[4]::INT END AS vehicles,
           CASE WHEN len(fields) <> 4 THEN 'field_count' WHEN nama_segmen IS NULL THEN 'segment'
                WHEN hour_start IS NULL THEN 'hour' WHEN vehicle_class IS NULL THEN 'class'
                WHEN vehicles IS NULL THEN 'vehicles' END AS problem
    FROM data_lines WHERE kind = 'volume'
),
run_times AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(stamp, '(\d{4}-\d\d-\d\d|\d\d-\D{3}-\d{4})_\d\d.\d\d.\d\d|\d\d-\d\d-\d{4}')
                THEN try_strptime(stamp, ['%Y-%m-%d_%H-%M-%S', '%Y-%m-%d_%H:%M:%S', '%d-%b-%Y_%H-%M-%S', '%d-%m-%Y'])
           END AS run_time
    FROM (SELECT DISTINCT file_name, regexp_extract(file_name, '^50_percent_speed_(.*)\.csv$', 1) AS stamp
          FROM report_lines)
),
archived_rows AS (
    SELECT folder, file_name, line_no, fields[1] AS nama_segment, fields[2] AS waktu,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(fields[3] AS DOUBLE) END AS durasi_diatas_50
    FROM data_lines WHERE kind = 'report'
),
report AS (
    SELECT segment AS nama_segment, strftime(min(moment), '%H:%M') AS waktu,
           epoch(max(moment) - min(moment)) / 60 AS durasi_diatas_50
    FROM reported GROUP BY segment
)
