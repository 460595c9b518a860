-- uses: patent_subclasses
WITH portfolios AS (
  SELECT applicant, subclass, count(*)::DOUBLE AS n, sum(n * n) OVER (PARTITION BY applicant) AS squares
  FROM (
    SELECT DISTINCT pct_nbr, upper(replace(trim(party.name, ' '), 'ß', 'SS')) AS applicant
    FROM (SELECT pct_nbr, unnest(assignee_harmonized) AS party FROM wo_documents)
  ) JOIN patent_subclasses USING (pct_nbr)
  WHERE applicant <> '' AND patent_year IS NOT NULL
  GROUP BY applicant, subclass
)
SELECT applicant, rival, row_number() OVER (PARTITION BY applicant ORDER BY round(proximity, 6) DESC, rival)::INT AS rival_rank,
       proximity, n_shared_subclasses
FROM (
  SELECT a.applicant, b.applicant AS rival, sum(a.n * b.n) / sqrt(max(a.squares * b.squares)) AS proximity,
         count(*)::INT AS n_shared_subclasses
  FROM portfolios a JOIN portfolios b USING (subclass) WHERE a.applicant <> b.applicant GROUP BY ALL
)
QUALIFY rival_rank <= 10
