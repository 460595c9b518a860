SELECT publication_number, filing_date,
       CASE WHEN list_contains(heads, 'H01M') THEN 'Batteries & Cells'
            WHEN list_contains(heads, 'F03D') THEN 'Wind' END AS energy_class
FROM (SELECT *, [entry.code[:4] FOR entry IN ipc] AS heads FROM publications)
WHERE country_code = 'WO' AND list_has_any(heads, ['H01M', 'F03D', 'H02S'])
