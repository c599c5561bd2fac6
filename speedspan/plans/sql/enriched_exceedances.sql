SELECT reading_id, segment AS nama_segment, kec_saat_ini, waktu_saat_ini, rata2_prosen_kec, avg_kec,
       nama_ruas, moment AS reading_time, strftime(moment, '%H:%M:%S') AS time_only
FROM parsed JOIN segment_sections ON segment = nama_segmen
WHERE exceeds
