-- uses: registry_clean
SELECT * FROM registry_clean WHERE inv_share > 0
