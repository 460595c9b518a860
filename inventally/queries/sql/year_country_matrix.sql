-- uses: ict_counts
SELECT filing_year, inventor_country, coalesce(fractional_patents, 0) AS fractional_patents
FROM (
  SELECT filing_year, unnest((SELECT list(DISTINCT inventor_country) FROM ict_counts)) AS inventor_country
  FROM (SELECT DISTINCT filing_year FROM ict_counts)
) LEFT JOIN ict_counts USING (filing_year, inventor_country)
