SELECT reading_id, nama_ruas, segment AS nama_segment, moment AS reading_time, kec_saat_ini, rata2_prosen_kec, avg_kec
FROM once JOIN members USING (segment)
WHERE exceeds
