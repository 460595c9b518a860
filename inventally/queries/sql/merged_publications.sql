-- uses: described_publications, described_changes
SELECT * FROM described_publications ANTI JOIN publication_changes USING (publication_number)
UNION ALL BY NAME
SELECT * FROM described_changes WHERE is_latest AND change_type <> 'delete'
