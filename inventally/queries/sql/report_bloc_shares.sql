-- uses: sector_bloc_shares
SELECT * EXCLUDE (sector) FROM sector_bloc_shares WHERE sector = 'ict'
