-- uses: registry_scan
SELECT pct_nbr, ctry_code, inv_share FROM registry UNION ALL SELECT pct_nbr, ctry_code, inv_share FROM registry_scan
