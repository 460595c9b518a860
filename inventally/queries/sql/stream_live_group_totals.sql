-- uses: described_changes
SELECT coalesce(ict_category, 0) AS ict_category, count(*) AS n_publications
FROM described_changes WHERE is_latest AND change_type <> 'delete' AND country_code = 'WO' GROUP BY ALL
