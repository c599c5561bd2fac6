SELECT staged_id, segment AS nama_segment, moment AS reading_time,
       figures[1] AS kec_saat_ini, figures[14] AS rata2_prosen_kec,
       CASE WHEN list_count(figures[2:13]) = 12 THEN list_sum(figures[2:13]) / 12 END AS avg_kec,
       (len(list_filter(texts, lambda figure: trim(figure, ' ') <> '')) - list_count(figures))::INT AS junk_values,
       CASE WHEN coalesce(segment, '') = '' THEN 'no_segment'
            WHEN moment IS NULL THEN 'bad_time'
            WHEN junk_values > 0 THEN 'bad_number'
            ELSE 'ok' END AS verdict
FROM uploads
