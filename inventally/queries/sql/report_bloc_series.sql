-- uses: sector_bloc_series
SELECT * EXCLUDE (sector) FROM sector_bloc_series WHERE sector = 'biotech' AND filing_year BETWEEN 1985 AND 2023
