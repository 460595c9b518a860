-- uses: counted_rows
SELECT ict_category, inventor_country, filing_year, sum(inv_share) AS fractional_patents
FROM counted_rows WHERE sector = 'ict' GROUP BY ALL
