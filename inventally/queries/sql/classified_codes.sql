-- uses: code_verdicts
SELECT publication_number, entry.code AS code, ict_group
FROM (SELECT publication_number, unnest(ipc) AS entry FROM publications) LEFT JOIN code_verdicts v ON v.code = entry.code
