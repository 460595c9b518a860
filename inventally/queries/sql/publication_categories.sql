-- uses: described_publications
SELECT publication_number, ict_category FROM described_publications
