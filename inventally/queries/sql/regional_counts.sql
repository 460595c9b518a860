-- uses: counted_rows
SELECT *, fractional_patents / sum(fractional_patents) OVER (PARTITION BY sector, inventor_country, filing_year) AS country_share
FROM (
  SELECT sector, inventor_country, coalesce(up_reg_code, 'unknown') AS up_reg_code, filing_year,
         sum(inv_share * if(reg_share > 0, reg_share, 1)) AS fractional_patents
  FROM counted_rows LEFT JOIN inventor_regions USING (reg_code)
  WHERE sector <> 'all' GROUP BY ALL
)
