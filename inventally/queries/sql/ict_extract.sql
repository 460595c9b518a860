-- uses: wo_documents
SELECT publication_number, filing_date, ict_category FROM wo_documents WHERE ict_category IS NOT NULL
