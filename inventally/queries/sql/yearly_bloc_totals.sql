-- uses: sector_bloc_series
SELECT * EXCLUDE (sector, rest_of_world) FROM sector_bloc_series WHERE sector = 'ict'
