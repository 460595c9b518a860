-- uses: read_registry
SELECT * FROM read_registry WHERE has_key AND has_country
