-- uses: sector_sources
SELECT publication_number, filing_date, ict_category, pct_nbr
FROM sector_sources WHERE sector = 'ict' AND pct_nbr IS NOT NULL AND filing_date IS NOT NULL
