-- uses: linked_inventors
WITH fates AS (
  SELECT sector, CASE WHEN pct_nbr IS NULL THEN 'bad_number' WHEN filing_date IS NULL THEN 'null_date' ELSE 'usable' END AS fate
  FROM sector_sources
  UNION ALL SELECT sector, 'key' FROM sector_keys
  UNION ALL SELECT sector, 'unmatched' FROM sector_keys ANTI JOIN linked_inventors USING (sector, pct_nbr)
  UNION ALL SELECT sector, CASE WHEN counted THEN 'counted' WHEN inv_share > 0 THEN 'bad_year' ELSE 'bad_share' END
  FROM linked_inventors
  UNION ALL SELECT unnest(['biotech', 'ict', 'all']), NULL
)
SELECT sector,
       count(*) FILTER (fate IN ('bad_number', 'null_date', 'usable')) AS n_source,
       count(*) FILTER (fate = 'bad_number') AS n_bad_number,
       count(*) FILTER (fate = 'null_date') AS n_null_date,
       count(*) FILTER (fate = 'usable') - count(*) FILTER (fate = 'key') AS n_duplicate,
       count(*) FILTER (fate = 'key') AS n_keys,
       count(*) FILTER (fate = 'unmatched') AS n_unmatched,
       count(*) FILTER (fate IN ('bad_share', 'bad_year', 'counted')) AS n_linked,
       count(*) FILTER (fate = 'bad_share') AS n_bad_share,
       count(*) FILTER (fate = 'bad_year') AS n_bad_year,
       count(*) FILTER (fate = 'counted') AS n_counted
FROM fates GROUP BY sector
