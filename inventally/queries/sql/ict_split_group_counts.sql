-- uses: counted_rows, wo_codes
SELECT ict_group, inventor_country, filing_year, sum(inv_share / n) AS fractional_patents
FROM counted_rows JOIN (
  SELECT pct_nbr, ict_group, count(*) OVER (PARTITION BY pct_nbr) AS n
  FROM wo_codes WHERE ict_group IS NOT NULL GROUP BY pct_nbr, ict_group
) USING (pct_nbr)
WHERE sector = 'ict' GROUP BY ALL
