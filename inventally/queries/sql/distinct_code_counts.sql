-- uses: described_publications
SELECT publication_number, total_ipc_count FROM described_publications
