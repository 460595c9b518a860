SELECT publication_number, filing_date, country_code,
       coalesce(array_to_string([entry.code FOR entry IN ipc], ';'), '') AS ipc_codes,
       coalesce(array_to_string([i.country_code FOR i IN inventor_harmonized], ';'), '') AS inventor_countries
FROM publications
