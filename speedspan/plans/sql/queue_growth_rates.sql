SELECT nama_ruas, origin_nomor, origin_slot, count(*) AS cells, origin_nomor - min(nomor) AS reach,
       epoch(first(slot_start ORDER BY nomor, slot_start) - origin_slot) / 60 AS minutes_to_reach,
       reach * 60 / nullif(minutes_to_reach, 0) AS segments_per_hour
FROM traced_cells
GROUP BY nama_ruas, origin_nomor, origin_slot
HAVING reach > 0
