SELECT file_name, fields[1] AS nomor, fields[2] AS nama_segmen, fields[3] AS nama_ruas
FROM data_lines
WHERE kind = 'relation'
