-- uses: counted_rows
SELECT inventor_country, filing_year, sum(inv_share) AS fractional_patents,
       sum(inv_share * intensity) AS weighted_patents, sum(if(intensity = 1, inv_share, 0)) AS core_patents
FROM counted_rows JOIN (
  SELECT pct_nbr, least(max(matched_ipc_count / total_ipc_count), 1) AS intensity
  FROM biotech_extract JOIN number_edits ON number = publication_number GROUP BY pct_nbr
) USING (pct_nbr)
WHERE sector = 'biotech' GROUP BY ALL
