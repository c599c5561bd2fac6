SELECT check_name, failed_rows, total_rows
FROM (
    SELECT count(*) AS total_rows,
           count(*) FILTER (coalesce(segment, '') = '') AS segment_missing,
           count(*) FILTER (segment <> nama_segment) AS segment_padded,
           count(*) FILTER (segment <> '' AND nama_segmen IS NULL) AS segment_unlisted,
           count(*) FILTER (moment IS NULL) AS time_unreadable,
           count(*) FILTER (moment > received_at) AS time_ahead,
           count(*) FILTER (speed IS NULL) AS speed_unusable,
           count(*) FILTER (coalesce(isnan(rata2_prosen_kec), true)) AS percent_missing,
           count(*) FILTER (len(list_filter(weeks, lambda week: NOT isnan(week))) < 12) AS history_incomplete,
           count(*) - count(DISTINCT reading_id) AS row_repeated
    FROM parsed LEFT JOIN (SELECT DISTINCT nama_segmen FROM segment_sections) ON segment = nama_segmen
) UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
