-- uses: number_edits, list_verdicts
SELECT c.*, n.pct_nbr, v.ict_category, coalesce(v.matched_ipc_count, 0) AS matched_ipc_count,
       list_distinct([i.country_code FOR i IN c.inventor_harmonized]) AS inventor_countries,
       row_number() OVER (PARTITION BY c.publication_number ORDER BY changed_at DESC, change_id DESC) = 1 AS is_latest
FROM (SELECT DISTINCT * FROM publication_changes) c
LEFT JOIN number_edits n ON n.number = c.publication_number
LEFT JOIN list_verdicts v ON v.ipc IS NOT DISTINCT FROM c.ipc
