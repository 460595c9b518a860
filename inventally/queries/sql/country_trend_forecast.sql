-- uses: sector_counts
WITH fits AS (
  SELECT sector, inventor_country, count(*)::INT AS n_years, unnest([2022, 2023, 2024]) AS filing_year,
         covar_pop(ln(fractional_patents), c.filing_year) / var_pop(c.filing_year) AS slope,
         avg(ln(fractional_patents)) AS mean_log, avg(c.filing_year) AS mean_year
  FROM sector_counts c WHERE c.filing_year BETWEEN 2010 AND 2021
  GROUP BY sector, inventor_country HAVING count(*) >= 3
)
SELECT sector, inventor_country, filing_year, n_years, exp(slope) AS growth_factor,
       exp(mean_log + slope * (filing_year - mean_year)) AS forecast_patents,
       coalesce(fractional_patents, 0) AS observed_patents
FROM fits LEFT JOIN sector_counts USING (sector, inventor_country, filing_year)
