WITH mentions AS (
    SELECT DISTINCT folder, nama_segment, run_time::DATE AS run_date
    FROM archived_rows JOIN run_times USING (file_name)
    WHERE nama_segment IS NOT NULL AND run_time IS NOT NULL
)
SELECT folder, nama_segment, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS days
FROM (SELECT *, run_date - (row_number() OVER (PARTITION BY folder, nama_segment ORDER BY run_date))::INT AS streak
      FROM mentions)
GROUP BY folder, nama_segment, streak
HAVING count(*) >= 3
