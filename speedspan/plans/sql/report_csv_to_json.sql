SELECT * EXCLUDE (line_no) FROM archived_rows
