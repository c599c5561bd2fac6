SELECT segment AS nama_segment, moment AS reading_time, reading_id, kec_saat_ini, rata2_prosen_kec, avg_kec,
       received_at, count(*) OVER (PARTITION BY segment, moment) AS versions
FROM timed
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY segment, moment)
