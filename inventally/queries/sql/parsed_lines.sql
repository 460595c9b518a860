-- uses: split_lines
SELECT l.file_name, l.line_no, l.delivered_at, l.line_text, l.fields IS NULL AS broken,
       coalesce(list_has_all(h.fields, ['pct_nbr', 'ctry_code', 'inv_share']), false) AS accepted,
       l.fields[list_position(h.fields, 'pct_nbr')] AS pct_nbr,
       l.fields[list_position(h.fields, 'ctry_code')] AS ctry_code,
       l.fields[list_position(h.fields, 'inv_share')] AS inv_share
FROM split_lines l LEFT JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
