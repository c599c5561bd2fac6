WITH winners AS (
    SELECT nomor, nama_segmen, nama_ruas FROM revisions
    QUALIFY row_number() OVER (PARTITION BY nama_segmen ORDER BY issued_on DESC, file_name DESC, line_no DESC) = 1
)
SELECT *, if(nama_segmen IN (SELECT nama_segmen FROM segment_sections), 'replaced', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT DISTINCT nomor, nama_segmen, nama_ruas, 'kept' FROM segment_sections ANTI JOIN winners USING (nama_segmen)
