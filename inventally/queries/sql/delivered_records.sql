-- uses: registry_scan, missing_tokens
SELECT file_name, line_no, delivered_at, pct_nbr, ctry_code,
       CASE WHEN regexp_full_match(s.inv_share, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
             AND isfinite(try_cast(s.inv_share AS DOUBLE)) THEN try_cast(s.inv_share AS DOUBLE) END AS inv_share
FROM registry_scan s JOIN registry_lines USING (file_name, line_no)
WHERE pct_nbr NOT IN (FROM missing_tokens) AND ctry_code NOT IN (FROM missing_tokens)
