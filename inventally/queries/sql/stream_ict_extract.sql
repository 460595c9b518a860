-- uses: described_changes
SELECT change_id, publication_number, pct_nbr, filing_date, ict_category
FROM described_changes WHERE change_type <> 'delete' AND country_code = 'WO' AND ict_category IS NOT NULL
