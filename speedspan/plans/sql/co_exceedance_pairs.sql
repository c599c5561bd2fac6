WITH sides AS (
    SELECT nama_ruas, segment, slot, count(*) OVER (PARTITION BY nama_ruas, segment) AS slots
    FROM exceeding_slots JOIN members USING (segment)
)
SELECT nama_ruas, a.segment AS segment_a, b.segment AS segment_b, count(*) AS shared_slots,
       a.slots AS slots_a, b.slots AS slots_b, count(*) / (a.slots + b.slots - count(*)) AS overlap
FROM sides a JOIN sides b USING (nama_ruas, slot)
WHERE a.segment < b.segment
GROUP BY nama_ruas, a.segment, b.segment, a.slots, b.slots
HAVING count(*) >= 3
