-- uses: sector_keys
SELECT pct_nbr, filing_year FROM sector_keys WHERE sector = 'all'
