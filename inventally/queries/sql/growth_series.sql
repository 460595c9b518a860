-- uses: sector_counts
WITH panel AS (
  SELECT sector, inventor_country, filing_year::INT AS filing_year, coalesce(fractional_patents, 0) AS fractional_patents
  FROM (
    SELECT *, unnest(generate_series(1985, 2023)) AS filing_year
    FROM (SELECT DISTINCT sector, inventor_country FROM sector_counts WHERE sector <> 'all' AND filing_year BETWEEN 1985 AND 2023)
  ) LEFT JOIN sector_counts USING (sector, inventor_country, filing_year)
)
SELECT *, fractional_patents / nullif(lag(fractional_patents) OVER years, 0) AS growth_ratio,
       CASE WHEN filing_year > 1986 THEN avg(fractional_patents) OVER (years ROWS 2 PRECEDING) END AS average_3y,
       sum(fractional_patents) OVER years AS running_total
FROM panel WINDOW years AS (PARTITION BY sector, inventor_country ORDER BY filing_year)
