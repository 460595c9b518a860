-- uses: sector_audits
SELECT DISTINCT pct_nbr, filing_date, matched FROM sector_audits WHERE sector = 'ict'
