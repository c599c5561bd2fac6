SELECT reading_id, moment AS reading_time, strftime(moment, '%H:%M:%S') AS time_only,
       strftime(moment, '%H:%M') AS waktu, epoch(moment)::BIGINT AS epoch_seconds
FROM parsed
