-- uses: sector_audits
SELECT * EXCLUDE (sector) FROM sector_audits WHERE sector = 'ict'
