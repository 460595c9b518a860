-- uses: sector_bloc_series
SELECT *, fractional_patents / sum(fractional_patents) OVER (PARTITION BY sector, filing_year) AS bloc_share
FROM (
  SELECT sector, filing_year, unnest(['US', 'JP', 'CN', 'UK', 'EU27', 'Rest of World']) AS bloc,
         unnest([us, jp, cn, uk, eu27, rest_of_world]) AS fractional_patents
  FROM sector_bloc_series WHERE filing_year >= 1980
)
