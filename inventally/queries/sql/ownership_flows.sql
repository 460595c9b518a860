-- uses: counted_rows
WITH owners AS (
  SELECT *, count(*) OVER (PARTITION BY pct_nbr) AS n
  FROM (
    SELECT DISTINCT pct_nbr, if(party.country_code = 'UK', 'GB', party.country_code) AS owner
    FROM (SELECT pct_nbr, unnest(assignee_harmonized) AS party FROM wo_documents)
  ) WHERE owner <> ''
)
SELECT sector, filing_year, unified_country AS inventor_country, coalesce(owner, 'unknown') AS owner_country,
       sum(inv_share / coalesce(n, 1)) AS fractional_patents
FROM counted_rows LEFT JOIN owners USING (pct_nbr)
WHERE sector <> 'all' GROUP BY ALL
