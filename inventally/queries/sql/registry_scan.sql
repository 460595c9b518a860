-- uses: parsed_lines
SELECT file_name, line_no, pct_nbr, ctry_code, inv_share
FROM parsed_lines WHERE accepted AND line_no <> 1 AND line_text <> '' AND NOT broken
