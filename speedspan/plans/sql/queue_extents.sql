SELECT nama_ruas, slot AS slot_start, min(nomor) AS tail_nomor, max(nomor) AS head_nomor, count(*) AS queue_length
FROM (SELECT *, nomor::HUGEINT - row_number() OVER (PARTITION BY nama_ruas, slot ORDER BY nomor) AS queue FROM cells)
GROUP BY nama_ruas, slot, queue
