SELECT * FROM report ORDER BY durasi_diatas_50 NULLS FIRST, nama_segment
