-- uses: counted_rows
SELECT sector, inventor_country, filing_year, sum(inv_share) AS fractional_patents FROM counted_rows GROUP BY ALL
