-- uses: linked_inventors
WITH registered AS (
  SELECT DISTINCT pct_nbr, if(ctry_code = 'UK', 'GB', ctry_code) AS country, true AS in_registry
  FROM linked_inventors WHERE sector = 'biotech'
), published AS (
  SELECT DISTINCT pct_nbr, if(inventor_country = 'UK', 'GB', inventor_country) AS country, true AS on_publication
  FROM biotech_extract JOIN number_edits ON number = publication_number
  WHERE inventor_country <> '' AND pct_nbr IN (SELECT pct_nbr FROM registered)
)
SELECT country, count(*) FILTER (in_registry AND on_publication) AS n_both,
       count(*) FILTER (in_registry IS NULL) AS n_publication_only,
       count(*) FILTER (on_publication IS NULL) AS n_registry_only
FROM registered FULL JOIN published USING (pct_nbr, country) GROUP BY ALL
