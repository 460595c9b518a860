SELECT l.*,
       CASE WHEN contains(h.line_text, chr(9)) THEN chr(9) ELSE '|' END AS separator,
       replace('("(?:[^"]|"")*"|[^"~][^~]*|)[~]', '~', separator) AS field_pattern,
       CASE WHEN regexp_full_match(l.line_text || separator, '(?:' || field_pattern || ')*') THEN [
         nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END, '')
         FOR f IN regexp_extract_all(l.line_text || separator, field_pattern)
       ] END AS fields
FROM registry_lines l LEFT JOIN registry_lines h ON h.file_name = l.file_name AND h.line_no = 1
