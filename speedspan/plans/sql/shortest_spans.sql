SELECT row_number() OVER (ORDER BY durasi_diatas_50 NULLS FIRST, nama_segment)::INT AS place, *
FROM report
QUALIFY place <= 20
