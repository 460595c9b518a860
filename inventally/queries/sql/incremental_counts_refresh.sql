-- uses: merged_publications, registry_clean
SELECT ctry_code AS inventor_country, left(filing_date::VARCHAR, 4)::INT AS filing_year, sum(inv_share) AS fractional_patents
FROM (
  SELECT pct_nbr, first(filing_date ORDER BY publication_number, filing_date) AS filing_date
  FROM merged_publications
  WHERE country_code = 'WO' AND matched_ipc_count > 0 AND len(inventor_countries) > 0 AND filing_date IS NOT NULL
  GROUP BY pct_nbr
) JOIN registry_clean USING (pct_nbr)
WHERE inv_share > 0 AND filing_date >= 1000
GROUP BY ALL
