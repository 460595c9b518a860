-- uses: biotech_run, ict_run
SELECT 'ict' AS sector, * FROM ict_run UNION ALL SELECT 'biotech', 0, * FROM biotech_run
