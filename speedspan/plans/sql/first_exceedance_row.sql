SELECT segment AS nama_segment, reading_id, moment AS reading_time, kec_saat_ini, rata2_prosen_kec, avg_kec,
       (SELECT min(nama_ruas) FROM segment_sections WHERE nama_segmen = segment) AS nama_ruas
FROM reported
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY moment NULLS LAST, reading_id) = 1
