-- uses: number_edits, list_verdicts
SELECT p.*, n.pct_nbr, v.ict_category, v.strict_category,
       coalesce(v.total_ipc_count, 0) AS total_ipc_count, coalesce(v.matched_ipc_count, 0) AS matched_ipc_count,
       list_distinct([i.country_code FOR i IN p.inventor_harmonized]) AS inventor_countries
FROM publications p
LEFT JOIN number_edits n ON n.number = p.publication_number
LEFT JOIN list_verdicts v ON v.ipc IS NOT DISTINCT FROM p.ipc
