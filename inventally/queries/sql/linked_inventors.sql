-- uses: registry_clean, sector_keys
SELECT sector, pct_nbr, ctry_code, inv_share, filing_date, filing_year, ict_category,
       coalesce(inv_share > 0 AND filing_year IS NOT NULL, false) AS counted
FROM registry_clean JOIN sector_keys USING (pct_nbr)
