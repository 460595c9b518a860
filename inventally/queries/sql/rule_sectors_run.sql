-- uses: rule_keys, registry_clean
SELECT sector, ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents
FROM rule_keys JOIN registry_clean USING (pct_nbr)
WHERE inv_share > 0 AND filing_year IS NOT NULL
GROUP BY ALL
