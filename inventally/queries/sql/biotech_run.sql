-- uses: sector_counts
SELECT * EXCLUDE (sector) FROM sector_counts WHERE sector = 'biotech'
