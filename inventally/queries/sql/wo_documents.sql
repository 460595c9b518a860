-- uses: described_publications
SELECT * FROM described_publications WHERE country_code = 'WO'
