-- uses: counted_rows
SELECT bloc, filing_year, sum(if(is_member, total, 0)) AS fractional_patents, fractional_patents / sum(total) AS world_share
FROM (
  SELECT *, EXISTS (
    SELECT 1 FROM bloc_members m
    WHERE m.bloc = c.bloc AND m.ctry_code = c.ctry_code
      AND coalesce(from_year <= filing_year, true) AND coalesce(filing_year <= to_year, true)
  ) AS is_member
  FROM (
    SELECT ctry_code, filing_year, sum(inv_share) AS total, unnest((SELECT list(DISTINCT bloc) FROM bloc_members)) AS bloc
    FROM counted_rows WHERE sector = 'all' GROUP BY ctry_code, filing_year
  ) c
)
GROUP BY bloc, filing_year
