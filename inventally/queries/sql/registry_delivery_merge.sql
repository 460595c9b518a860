-- uses: registry_clean, delivered_records
SELECT pct_nbr, ctry_code, inv_share, file_name
FROM delivered_records QUALIFY file_name = max(file_name) OVER (PARTITION BY pct_nbr)
UNION ALL
SELECT *, NULL FROM registry_clean ANTI JOIN delivered_records USING (pct_nbr)
