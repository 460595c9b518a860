-- uses: delivered_records
SELECT file_name, accepted, count(*) FILTER (line_no <> 1) AS n_lines,
       count(*) FILTER (accepted AND line_no <> 1 AND line_text = '') AS n_empty,
       count(*) FILTER (line_no <> 1 AND (broken OR NOT accepted)) AS n_rejected,
       n_lines - n_empty - n_rejected - count(d.pct_nbr) AS n_dropped, count(d.pct_nbr) AS n_loaded
FROM parsed_lines LEFT JOIN delivered_records d USING (file_name, line_no)
GROUP BY file_name, accepted
