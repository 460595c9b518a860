-- uses: merged_publications, registry_delivery_merge, ict_counts
WITH revised AS (
  SELECT ctry_code AS inventor_country, left(filing_date::VARCHAR, 4)::INT AS filing_year, sum(inv_share) AS total
  FROM (
    SELECT pct_nbr, first(filing_date ORDER BY publication_number, filing_date) AS filing_date
    FROM merged_publications WHERE country_code = 'WO' AND ict_category IS NOT NULL AND filing_date IS NOT NULL
    GROUP BY pct_nbr
  ) JOIN registry_delivery_merge USING (pct_nbr)
  WHERE inv_share > 0 AND filing_date >= 1000
  GROUP BY ALL
)
SELECT inventor_country, filing_year,
       coalesce(fractional_patents, 0) AS fractional_before, coalesce(total, 0) AS fractional_after,
       CASE WHEN fractional_patents IS NULL THEN 'added' WHEN total IS NULL THEN 'removed'
            WHEN abs(total - fractional_patents) <= 0.0000005 THEN 'same'
            WHEN total > fractional_patents THEN 'up' ELSE 'down' END AS revision
FROM ict_counts FULL JOIN revised USING (inventor_country, filing_year)
