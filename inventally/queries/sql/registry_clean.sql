-- uses: registry_records
SELECT pct_nbr, ctry_code, inv_share FROM registry_records
