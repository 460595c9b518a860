SELECT publication_number, filing_date, ipc, copies, unnest([entry.code FOR entry IN ipc]) AS code
FROM (SELECT publication_number, filing_date, ipc, count(*) AS copies FROM publications WHERE country_code = 'WO' GROUP BY ALL)
