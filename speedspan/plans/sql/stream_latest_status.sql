SELECT segment AS nama_segment, reading_id, moment AS reading_time, kec_saat_ini, rata2_prosen_kec, avg_kec,
       exceeds AS is_exceeding
FROM timed
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY moment DESC, reading_id DESC) = 1
