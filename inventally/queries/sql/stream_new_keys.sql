-- uses: described_changes, all_patents
SELECT pct_nbr, change_id, publication_number, filing_date, count(*) OVER (PARTITION BY pct_nbr) AS n_changes
FROM described_changes ANTI JOIN all_patents USING (pct_nbr)
WHERE change_type <> 'delete' AND country_code = 'WO' AND filing_date IS NOT NULL AND pct_nbr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pct_nbr ORDER BY changed_at, change_id) = 1
