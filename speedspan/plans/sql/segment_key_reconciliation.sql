WITH listed AS (
    SELECT DISTINCT nama_segmen AS segment FROM segment_sections WHERE nama_segmen IS NOT NULL
), reporting AS (
    SELECT segment, count(*) AS readings, count(*) FILTER (exceeds) AS exceeding FROM named GROUP BY ALL
), loosened AS (
    SELECT segment, translate(regexp_replace(segment, '[ \t\x{00A0}]', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT segment FROM listed UNION SELECT segment FROM reporting)
), suggestions AS (
    SELECT loose, min(segment) AS suggestion FROM listed JOIN loosened USING (segment) GROUP BY ALL
)
SELECT segment AS segment_name, 'unlisted' AS finding, readings, exceeding, suggestion
FROM reporting ANTI JOIN listed USING (segment) JOIN loosened USING (segment) LEFT JOIN suggestions USING (loose)
UNION ALL
SELECT segment, 'silent', 0, 0, NULL FROM listed ANTI JOIN reporting USING (segment)
