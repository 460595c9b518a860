-- uses: sector_coverage
SELECT * EXCLUDE (sector) FROM sector_coverage WHERE sector = 'ict' ORDER BY filing_year DESC LIMIT 15
