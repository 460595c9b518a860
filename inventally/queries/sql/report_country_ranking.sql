-- uses: sector_rankings, biotech_run
SELECT * EXCLUDE (sector),
       (SELECT min(filing_year) FROM biotech_run) AS first_year, (SELECT max(filing_year) FROM biotech_run) AS last_year
FROM sector_rankings WHERE sector = 'biotech'
