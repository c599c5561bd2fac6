SELECT reading_id, segment AS nama_segment, kec_saat_ini, waktu_saat_ini,
       COLUMNS('^waktu_minggu_'), COLUMNS('^kec_\d'), rata2_prosen_kec, avg_kec
FROM parsed
