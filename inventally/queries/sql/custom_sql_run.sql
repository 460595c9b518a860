-- uses: clean_energy_keys, registry_clean
SELECT scope, ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents
FROM (SELECT *, unnest(['total', energy_class]) AS scope FROM clean_energy_keys) JOIN registry_clean USING (pct_nbr)
WHERE inv_share > 0 AND filing_year IS NOT NULL AND scope IS NOT NULL
GROUP BY ALL
