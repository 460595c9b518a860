-- uses: counted_rows, wo_documents
SELECT sector, inventor_country, filing_year, sum(inv_share) AS fractional_patents,
       coalesce(sum(inv_share) FILTER (filled), 0) AS filled_patents
FROM (
  SELECT sector, unified_country AS inventor_country, filing_year, inv_share, false AS filled FROM counted_rows
  UNION ALL
  SELECT sector, coalesce(country, 'unknown'), filing_year, 1 / count(*) OVER (PARTITION BY sector, pct_nbr), true
  FROM sector_keys
  LEFT JOIN (
    SELECT DISTINCT pct_nbr, CASE code WHEN 'UK' THEN 'GB' ELSE code END AS country
    FROM (SELECT pct_nbr, unnest(inventor_countries) AS code FROM wo_documents)
    WHERE code <> ''
  ) USING (pct_nbr)
  WHERE filing_year IS NOT NULL AND pct_nbr NOT IN (SELECT pct_nbr FROM counted_rows)
)
WHERE sector <> 'all'
GROUP BY ALL
