-- uses: counted_rows
WITH stakes AS (SELECT sector, filing_year, pct_nbr, unified_country AS country, sum(inv_share) AS stake FROM counted_rows GROUP BY ALL)
SELECT sector, filing_year, a.country AS country_a, b.country AS country_b,
       count(*) AS n_patents, sum(a.stake * b.stake) AS pair_weight
FROM stakes a JOIN stakes b USING (sector, filing_year, pct_nbr)
WHERE a.country < b.country GROUP BY ALL
