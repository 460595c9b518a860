-- uses: code_verdicts
SELECT code, ict_group, count(*) AS n_entries
FROM (SELECT unnest(ipc) AS entry FROM publications) JOIN code_verdicts ON code = entry.code
GROUP BY ALL
