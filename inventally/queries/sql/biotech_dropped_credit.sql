-- uses: biotech_run
WITH inclusive AS (
  SELECT ctry_code AS inventor_country, left(filing_date::VARCHAR, 4)::INT AS filing_year, sum(inv_share) AS total
  FROM (
    SELECT pct_nbr, first(filing_date ORDER BY publication_number, filing_date) AS filing_date
    FROM wo_documents WHERE matched_ipc_count > 0 AND filing_date IS NOT NULL GROUP BY pct_nbr
  ) JOIN read_registry USING (pct_nbr)
  WHERE has_key AND (has_country OR ctry_code = 'NA') AND inv_share > 0 AND filing_date >= 1000
  GROUP BY ALL
)
SELECT inventor_country, filing_year,
       coalesce(fractional_patents, 0) AS fractional_standard, coalesce(total, 0) AS fractional_inclusive
FROM biotech_run FULL JOIN inclusive USING (inventor_country, filing_year)
