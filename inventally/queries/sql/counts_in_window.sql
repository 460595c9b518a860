-- uses: ict_counts
SELECT * FROM ict_counts WHERE filing_year BETWEEN 1985 AND 2023
