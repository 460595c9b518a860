-- uses: sector_bloc_series
SELECT filing_year, rest_of_world FROM sector_bloc_series WHERE sector = 'ict'
