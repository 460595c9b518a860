-- uses: wo_documents
SELECT publication_number, application_number, pct_number, filing_date,
       unnest(inventor_countries) AS inventor_country, total_ipc_count, matched_ipc_count
FROM wo_documents WHERE matched_ipc_count > 0
