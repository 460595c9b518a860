-- uses: citations, counted_rows
WITH stakes AS (SELECT pct_nbr, ctry_code, sum(inv_share) AS stake FROM counted_rows WHERE sector = 'all' GROUP BY ALL)
SELECT a.ctry_code AS citing_country, b.ctry_code AS cited_country,
       count(*) AS n_citations, sum(a.stake * b.stake) AS fractional_citations
FROM citations JOIN stakes a ON a.pct_nbr = citing JOIN stakes b ON b.pct_nbr = cited
GROUP BY ALL
