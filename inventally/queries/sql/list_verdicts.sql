-- uses: code_verdicts
SELECT ipc, count(DISTINCT code) AS total_ipc_count, count(*) FILTER (is_biotech) AS matched_ipc_count,
       min(ict_group) AS ict_category, min(strict_group) AS strict_category
FROM (SELECT ipc, unnest(ipc) AS entry FROM (SELECT ipc FROM publications UNION SELECT ipc FROM publication_changes))
JOIN code_verdicts ON code = entry.code
GROUP BY ipc
