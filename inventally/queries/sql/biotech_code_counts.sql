-- uses: described_publications
SELECT publication_number, matched_ipc_count FROM described_publications
