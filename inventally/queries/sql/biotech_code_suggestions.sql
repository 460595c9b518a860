-- uses: wo_codes, all_patents
WITH patents AS (
  SELECT pct_nbr, EXISTS (SELECT 1 FROM wo_codes c WHERE c.pct_nbr = p.pct_nbr AND is_biotech) AS inside FROM all_patents p
)
SELECT code, count(DISTINCT pct_nbr) AS n_patents, count(DISTINCT pct_nbr) FILTER (inside) AS n_biotech,
       n_biotech / n_patents AS confidence, confidence / (SELECT avg(inside::INT) FROM patents) AS lift
FROM wo_codes JOIN patents USING (pct_nbr)
WHERE NOT is_biotech
GROUP BY code HAVING n_biotech >= 2 AND 2 * n_biotech >= n_patents
