-- uses: patent_subclasses
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY subclass) AS n FROM patent_subclasses)
SELECT a.subclass AS subclass_a, b.subclass AS subclass_b, count(*) AS n_patents,
       count(*) * (SELECT count(DISTINCT pct_nbr) FROM sized) / (a.n * b.n) AS lift, min(a.patent_year) AS first_year
FROM sized a JOIN sized b ON a.pct_nbr = b.pct_nbr AND a.subclass < b.subclass
GROUP BY a.subclass, b.subclass, a.n, b.n
