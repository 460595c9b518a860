-- uses: registry_records
SELECT pct_nbr, ctry_code, share_text AS inv_share FROM registry_records
