SELECT name, coalesce(nullif(lower(array_to_string(regexp_extract_all(name, '[\pL\pN]+'), '_')), ''), 'category') AS slug
FROM (SELECT DISTINCT unnest([party.name FOR party IN assignee_harmonized]) AS name FROM publications)
WHERE name IS NOT NULL
