-- uses: counted_rows
SELECT *,
       CASE WHEN ctry_code IN ('US', 'JP', 'CN') THEN ctry_code
            WHEN ctry_code IN ('UK', 'GB') THEN 'UK'
            WHEN ctry_code IN ('AT', 'BE', 'BG', 'CY', 'CZ', 'DE', 'DK', 'EE', 'ES', 'FI', 'FR', 'GR', 'HR', 'HU',
                               'IE', 'IT', 'LT', 'LU', 'LV', 'MT', 'NL', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK') THEN 'EU27'
            ELSE 'Rest of World' END AS bloc
FROM counted_rows
