-- uses: sector_bloc_series
SELECT * EXCLUDE (sector) FROM sector_bloc_series WHERE sector = 'all' AND filing_year >= 1980
