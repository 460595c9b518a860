-- uses: registry_clean
SELECT pct_nbr, count(*) AS n_rows, count(*) FILTER (coalesce(inv_share, 0) <= 0) AS n_unusable,
       sum(greatest(inv_share, 0)) AS share_sum, if(share_sum < 1, 'under', 'over') AS verdict
FROM registry_clean GROUP BY pct_nbr HAVING round(share_sum, 6) NOT BETWEEN 0.999 AND 1.001
