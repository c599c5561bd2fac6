SELECT segment AS nama_segment, slot + INTERVAL 7 DAY AS target_slot,
       CASE WHEN list_count(rolled) = 12 THEN list_sum(rolled) / 12 END AS avg_kec,
       len(usable)::INT AS usable_weeks, list_avg(usable) AS usable_mean
FROM (SELECT segment, slot, list_prepend(kec_saat_ini, weeks[1:11]) AS rolled,
             list_filter(rolled, lambda week: week BETWEEN 0 AND 200) AS usable
      FROM timed
      QUALIFY row_number() OVER (PARTITION BY segment, isodow(slot), slot::TIME
                                 ORDER BY slot DESC, reading_id DESC) = 1)
