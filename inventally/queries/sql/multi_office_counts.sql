-- uses: counted_rows
SELECT sector, inventor_country, filing_year, sum(inv_share) AS fractional_patents,
       sum(if(len(offices) > 0, inv_share, 0)) AS national_patents,
       sum(if(list_has_all(offices, ['US', 'EP', 'JP']), inv_share, 0)) AS triadic_patents
FROM counted_rows LEFT JOIN (
  SELECT d.pct_nbr, list(DISTINCT p.country_code) AS offices
  FROM wo_documents d JOIN publications p USING (pct_number)
  WHERE pct_number <> '' AND p.country_code <> 'WO' AND regexp_full_match(p.country_code, '[A-Z]{2}')
  GROUP BY ALL
) USING (pct_nbr)
WHERE sector <> 'all' GROUP BY ALL
