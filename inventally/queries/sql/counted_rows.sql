-- uses: registry_records, sector_keys
SELECT *, ctry_code AS inventor_country, CASE ctry_code WHEN 'UK' THEN 'GB' ELSE ctry_code END AS unified_country
FROM registry_records JOIN sector_keys USING (pct_nbr)
WHERE inv_share > 0 AND filing_year IS NOT NULL
