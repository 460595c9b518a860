-- uses: ict_counts
SELECT min(filing_year) AS first_year, max(filing_year) AS last_year FROM ict_counts
