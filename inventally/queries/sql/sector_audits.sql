-- uses: sector_keys, registry_clean
SELECT sector, pct_nbr, filing_date, left(filing_date::VARCHAR, 4)::INT AS filing_year, ctry_code, inv_share,
       ctry_code IS NOT NULL AS matched
FROM sector_keys LEFT JOIN registry_clean USING (pct_nbr)
