SELECT now.segment AS nama_segment, now.slot AS slot_start, earlier.speed AS speed_before, now.speed AS speed_after,
       min(later.slot) AS recovered_slot
FROM slot_speeds now
JOIN slot_speeds earlier ON earlier.segment = now.segment AND earlier.slot = now.slot - INTERVAL 5 MINUTE
LEFT JOIN slot_speeds later ON later.segment = now.segment AND later.speed > earlier.speed / 2
                           AND later.slot > now.slot AND later.slot <= now.slot + INTERVAL 120 MINUTE
WHERE earlier.speed > 0 AND now.speed <= earlier.speed / 2
GROUP BY ALL
