WITH pairs AS (
    SELECT DISTINCT up.segment AS nama_segment, down.segment AS downstream_segment,
           unnest([0, 5, 10, 15]) AS lag_minutes
    FROM places up JOIN places down ON up.nama_ruas = down.nama_ruas AND down.nomor = up.nomor::HUGEINT + 1
)
SELECT nama_segment, downstream_segment, lag_minutes, count(*) AS matched_slots,
       CASE WHEN count(DISTINCT up.speed) > 1 AND count(DISTINCT down.speed) > 1
            THEN corr(up.speed, down.speed) END AS correlation
FROM pairs
JOIN slot_speeds up ON up.segment = nama_segment
JOIN slot_speeds down ON down.segment = downstream_segment AND down.slot = up.slot - to_minutes(lag_minutes)
GROUP BY ALL
HAVING count(*) >= 12
