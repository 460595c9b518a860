-- uses: counted_rows
SELECT sector, inventor_country, filing_year, sum(inv_share) AS fractional_patents, count(*) AS n_rows
FROM counted_rows WHERE sector <> 'all' GROUP BY ALL
