-- uses: counted_rows
SELECT sector, inventor_country, filing_year, sum(inv_share) AS fractional_patents, count(DISTINCT pct_nbr) AS whole_patents,
       sum(inv_share / total) AS rescaled_patents, count(DISTINCT pct_nbr) FILTER (n_countries > 1) AS international_patents
FROM counted_rows JOIN (
  SELECT sector, pct_nbr, sum(inv_share) AS total, count(DISTINCT unified_country) AS n_countries FROM counted_rows GROUP BY ALL
) USING (sector, pct_nbr)
GROUP BY ALL
