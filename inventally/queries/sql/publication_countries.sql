SELECT publication_number, unnest(list_distinct([i.country_code FOR i IN inventor_harmonized])) AS inventor_country
FROM publications
