WITH changed AS (
  SELECT *, row_number() OVER (PARTITION BY publication_number ORDER BY changed_at, change_id)::INT AS version,
         make_timestamp(epoch_us(changed_at)) AS valid_from, change_type = 'delete' AS deleted
  FROM (SELECT DISTINCT ON (change_id) * FROM publication_changes)
)
SELECT v.publication_number, v.version, v.change_id, v.valid_from, successor.valid_from AS valid_to, v.deleted,
       if(v.deleted, NULL, v.country_code) AS country_code, if(v.deleted, NULL, v.filing_date) AS filing_date,
       if(v.deleted, NULL, coalesce(array_to_string([entry.code FOR entry IN v.ipc], ';'), '')) AS ipc_codes,
       if(v.deleted, NULL, coalesce(array_to_string([i.country_code FOR i IN v.inventor_harmonized], ';'), '')) AS inventor_countries
FROM (SELECT *, 0 AS version, false AS deleted FROM publications UNION ALL BY NAME SELECT * FROM changed) v
LEFT JOIN changed successor ON successor.publication_number = v.publication_number AND successor.version = v.version + 1
