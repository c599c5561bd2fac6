WITH files AS (
    SELECT folder, file_name, list(line_text ORDER BY line_no) AS content,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM report_lines GROUP BY folder, file_name
)
SELECT folder, file_name, run_time, data_lines,
       first_value(file_name) OVER (same_content ORDER BY run_time NULLS LAST, file_name) AS original_file,
       count(*) OVER same_content AS copies
FROM files JOIN run_times USING (file_name)
WINDOW same_content AS (PARTITION BY folder, content)
