-- uses: sector_counts
SELECT *, row_number() OVER (PARTITION BY sector ORDER BY round(fractional_total, 6) DESC, country)::INT AS country_rank
FROM (
  SELECT sector, inventor_country AS country, sum(fractional_patents) AS fractional_total,
         sum(if(filing_year >= 2010, fractional_patents, 0)) AS fractional_recent
  FROM sector_counts GROUP BY ALL
)
