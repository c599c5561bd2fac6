WITH turns AS (
    SELECT segment, moment, reading_id, exceeds FROM punctual WHERE exceeds OR rata2_prosen_kec < 40
    QUALIFY exceeds <> lag(exceeds, 1, false) OVER (PARTITION BY segment ORDER BY moment, reading_id)
)
SELECT reading_id AS opening_id, segment AS nama_segment, moment AS opened_at,
       lead(reading_id) OVER series AS closing_id, lead(moment) OVER series AS closed_at
FROM turns
WINDOW series AS (PARTITION BY segment ORDER BY moment, reading_id)
QUALIFY exceeds
