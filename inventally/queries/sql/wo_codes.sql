-- uses: wo_documents
SELECT pct_nbr, v.* FROM (SELECT pct_nbr, unnest(ipc) AS entry FROM wo_documents) JOIN code_verdicts v ON code = entry.code
WHERE code <> ''
