-- uses: biotech_extract, ict_extract
SELECT s.*, pct_nbr
FROM (
  SELECT 'biotech' AS sector, publication_number, filing_date, NULL::INT AS ict_category FROM biotech_extract
  UNION ALL SELECT 'ict', publication_number, filing_date, ict_category FROM ict_extract
  UNION ALL SELECT 'all', publication_number, filing_date, NULL FROM wo_documents
) s LEFT JOIN number_edits ON number = publication_number
