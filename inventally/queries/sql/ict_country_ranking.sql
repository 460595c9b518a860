-- uses: sector_rankings
SELECT * EXCLUDE (sector) FROM sector_rankings WHERE sector = 'ict'
