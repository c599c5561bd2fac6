WITH runs AS (
    SELECT *, lag(file_name) OVER (PARTITION BY folder ORDER BY file_name) AS previous_file
    FROM (SELECT DISTINCT folder, file_name FROM report_lines
          WHERE regexp_full_match(file_name, '50_percent_speed_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv'))
    QUALIFY previous_file IS NOT NULL
), entries AS (
    SELECT * FROM archived_rows WHERE nama_segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, nama_segment ORDER BY line_no) = 1
), earlier AS (
    SELECT runs.*, nama_segment, true AS was_there, waktu AS old_waktu, durasi_diatas_50 AS old_minutes
    FROM runs JOIN entries ON entries.folder = runs.folder AND entries.file_name = previous_file
), later AS (
    SELECT runs.*, nama_segment, true AS is_there, waktu AS new_waktu, durasi_diatas_50 AS new_minutes
    FROM runs JOIN entries USING (folder, file_name)
)
SELECT folder, file_name, nama_segment, previous_file,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_waktu, new_waktu, old_minutes, new_minutes
FROM earlier FULL JOIN later USING (folder, file_name, previous_file, nama_segment)
WHERE (was_there, old_waktu, old_minutes) IS DISTINCT FROM (is_there, new_waktu, new_minutes)
