-- uses: sector_keys
WITH applicants AS (
  SELECT *, count(*) OVER (PARTITION BY pct_nbr) AS n
  FROM (
    SELECT DISTINCT pct_nbr, upper(replace(trim(party.name, ' '), 'ß', 'SS')) AS applicant
    FROM (SELECT pct_nbr, unnest(assignee_harmonized) AS party FROM wo_documents)
  ) WHERE applicant <> ''
)
SELECT sector, applicant,
       row_number() OVER (PARTITION BY sector ORDER BY round(sum(1 / n), 6) DESC, applicant)::INT AS applicant_rank,
       sum(1 / n) AS fractional_patents, count(*) AS n_patents
FROM applicants JOIN sector_keys USING (pct_nbr)
WHERE filing_year IS NOT NULL
GROUP BY sector, applicant QUALIFY applicant_rank <= 20
