WITH headers AS (
    SELECT kind, file_name, fields AS headings,
           len(list_filter(fields, lambda name: regexp_full_match(name, '[ -~]*') AND lower(name) = 'nama segmen')) = 1
           AND len(list_filter(fields, lambda name: regexp_full_match(name, '[ -~]*') AND lower(name) = 'nama ruas')) = 1
           AS usable_as_relation
    FROM split_lines WHERE line_no = 1 AND kind <> 'report'
)
SELECT kind || '_lines' AS source_table, file_name, line_no, column_no, headings[column_no] AS heading,
       fields[column_no] AS field_text, usable_as_relation
FROM (SELECT *, generate_subscripts(headings, 1)::INT AS column_no FROM headers) JOIN data_lines USING (kind, file_name)
