WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY nama_ruas, slot, nomor DESC) AS id FROM cells
), touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM (SELECT *, slot + INTERVAL 5 MINUTE * unnest([-1, 0, 1]) AS near FROM numbered) a
    JOIN numbered b ON a.nama_ruas = b.nama_ruas AND a.near = b.slot AND abs(a.nomor::HUGEINT - b.nomor) <= 1
), reached(seed, id) AS (
    SELECT id, id FROM touching GROUP BY id HAVING id = min(other)
    UNION
    SELECT seed, other FROM reached JOIN touching USING (id)
)
SELECT nama_ruas, min(slot) AS start_slot, arg_min(nomor, id) AS start_nomor, max(slot) AS end_slot,
       min(nomor) AS low_nomor, max(nomor) AS high_nomor, count(*) AS cells
FROM numbered JOIN (SELECT id, min(seed) AS event FROM reached GROUP BY id) USING (id)
GROUP BY nama_ruas, event
