SELECT nama_ruas, week_start,
       row_number() OVER (PARTITION BY nama_ruas, week_start ORDER BY exceeding_minutes DESC, segment)::INT AS place,
       segment AS nama_segment, exceeding_minutes,
       exceeding_minutes / sum(exceeding_minutes) OVER (PARTITION BY nama_ruas, week_start) AS section_share
FROM (SELECT nama_ruas, date_trunc('week', slot)::DATE AS week_start, segment, 5 * count(*) AS exceeding_minutes
      FROM exceeding_slots JOIN members USING (segment) GROUP BY ALL)
QUALIFY place <= 3
