SELECT reading_id, segment AS nama_segment, moment AS reading_time, nama_ruas, issued_on
FROM timed LEFT JOIN revisions ON segment = nama_segmen AND issued_on <= moment::DATE
WHERE exceeds
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY issued_on DESC, file_name DESC, line_no DESC) = 1
