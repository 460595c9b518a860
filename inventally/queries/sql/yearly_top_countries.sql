-- uses: sector_counts
WITH ranked AS (
  SELECT sector, filing_year, inventor_country,
         row_number() OVER (one_year ORDER BY round(fractional_patents, 6) DESC, inventor_country)::INT AS country_rank,
         fractional_patents, fractional_patents / sum(fractional_patents) OVER one_year AS world_share
  FROM sector_counts WINDOW one_year AS (PARTITION BY sector, filing_year)
)
SELECT r.*, p.country_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON (p.sector, p.inventor_country, p.filing_year + 1) = (r.sector, r.inventor_country, r.filing_year)
WHERE r.country_rank <= 10
