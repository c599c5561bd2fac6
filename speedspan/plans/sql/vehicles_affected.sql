SELECT slots.segment AS nama_segment, min(slot) AS start_slot, count(*) AS slots, count(flow) AS counted_slots,
       sum(flow) / 12 AS affected_vehicles
FROM exceeding_slots slots
LEFT JOIN flows ON flows.segment = slots.segment AND clock_hour = date_trunc('hour', slot)
GROUP BY slots.segment, episode
