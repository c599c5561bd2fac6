SELECT reading_id, hour_start, vehicle_class, vehicles, segment AS nama_segment, moment AS reading_time
FROM timed JOIN counts ON segment = nama_segmen AND moment >= hour_start AND moment < hour_start + INTERVAL 1 HOUR
WHERE exceeds
