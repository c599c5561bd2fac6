WITH daily AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY nama_segmen, issued_on ORDER BY file_name DESC, line_no DESC) = 1
), moves AS (
    SELECT * FROM daily
    QUALIFY nama_ruas IS DISTINCT FROM lag(nama_ruas) OVER (PARTITION BY nama_segmen ORDER BY issued_on)
)
SELECT nama_segmen, issued_on AS valid_from, lead(issued_on) OVER by_date AS valid_to, nama_ruas,
       (row_number() OVER by_date)::INT AS version_no
FROM moves
WINDOW by_date AS (PARTITION BY nama_segmen ORDER BY issued_on)
