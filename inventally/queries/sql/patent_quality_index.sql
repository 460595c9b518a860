-- uses: citations, patent_subclasses
WITH offices AS (
  SELECT DISTINCT d.pct_nbr, p.country_code
  FROM wo_documents d JOIN publications p USING (pct_number)
  WHERE pct_number <> '' AND p.country_code <> 'WO' AND regexp_full_match(p.country_code, '[A-Z]{2}')
), measured AS (
  SELECT sector, pct_nbr, filing_year,
         (SELECT count(*) FROM patent_subclasses s WHERE s.pct_nbr = k.pct_nbr)::INT AS n_subclasses,
         (SELECT count(*) FROM offices o WHERE o.pct_nbr = k.pct_nbr)::INT AS n_offices,
         (SELECT count(*) FROM citations WHERE citing = k.pct_nbr) AS n_cited,
         (SELECT count(*) FROM citations WHERE cited = k.pct_nbr AND years_later BETWEEN 0 AND 5) AS n_timely_citing
  FROM sector_keys k
)
SELECT *,
       if(filing_year IS NULL, NULL,
          (rank() OVER (cohort ORDER BY n_subclasses) + rank() OVER (cohort ORDER BY n_offices)
           + rank() OVER (cohort ORDER BY n_cited) + rank() OVER (cohort ORDER BY n_timely_citing) - 4)
          / (4 * count(*) OVER cohort)) AS quality_index,
       if(filing_year IS NULL, NULL,
          n_timely_citing > 0 AND 100 * (rank() OVER (cohort ORDER BY n_timely_citing DESC) - 1) < count(*) OVER cohort
       ) AS breakthrough
FROM measured
WINDOW cohort AS (PARTITION BY sector, filing_year)
