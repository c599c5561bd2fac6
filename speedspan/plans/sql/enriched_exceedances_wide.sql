SELECT reading_id, segment AS nama_segment, kec_saat_ini, waktu_saat_ini, COLUMNS('^waktu_minggu_'),
       rata2_prosen_kec, avg_kec, nama_ruas
FROM parsed JOIN segment_sections ON segment = nama_segmen
WHERE exceeds
