-- uses: sector_keys
SELECT pct_nbr, publication_number, filing_date, filing_year FROM sector_keys WHERE sector = 'all'
