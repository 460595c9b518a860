-- uses: described_publications
SELECT publication_number, filing_date, country_code FROM described_publications WHERE matched_ipc_count > 0
