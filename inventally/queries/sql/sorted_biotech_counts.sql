-- uses: biotech_run
SELECT * FROM biotech_run ORDER BY filing_year, fractional_patents DESC
