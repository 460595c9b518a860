-- uses: rule_keys, registry_clean
SELECT sector, category,
       coalesce(nullif(lower(array_to_string(regexp_extract_all(category, '[\pL\pN]+'), '_')), ''), 'category') AS slug,
       ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents
FROM rule_keys JOIN registry_clean USING (pct_nbr)
WHERE inv_share > 0 AND filing_year IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
