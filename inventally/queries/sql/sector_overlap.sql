-- uses: rule_keys, sector_keys
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY sector) AS n
  FROM (SELECT sector, pct_nbr FROM sector_keys WHERE sector <> 'all' UNION ALL SELECT 'user:' || sector, pct_nbr FROM rule_keys)
)
SELECT a.sector AS sector_a, b.sector AS sector_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.pct_nbr = b.pct_nbr AND a.sector < b.sector
GROUP BY a.sector, b.sector, a.n, b.n
