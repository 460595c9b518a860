-- uses: wo_codes, all_patents
SELECT *, count(*) OVER (PARTITION BY pct_nbr) AS n_subclasses
FROM (
  SELECT DISTINCT pct_nbr, filing_year AS patent_year, code[:4] AS subclass
  FROM wo_codes JOIN all_patents USING (pct_nbr) WHERE regexp_full_match(code[:4], '[A-H][0-9][0-9][A-Z]')
)
