-- uses: linked_inventors
SELECT ctry_code, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, ctry_code)::INT AS country_rank
FROM linked_inventors WHERE sector = 'ict' GROUP BY ctry_code
