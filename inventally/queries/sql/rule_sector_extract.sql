-- uses: rule_matches, code_lists
WITH fits AS (
  SELECT * FROM rule_matches m
  WHERE NOT EXISTS (
    SELECT 1 FROM rule_matches x
    WHERE x.is_exclusion AND x.code = m.code AND x.sector = m.sector AND x.category IS NOT DISTINCT FROM m.category
  )
), decided AS (
  SELECT publication_number, filing_date, min(rule_id) AS rule_id, unnest(range(copies)) AS copy
  FROM code_lists JOIN fits USING (code)
  GROUP BY publication_number, filing_date, ipc, copies, sector
)
SELECT sector, publication_number, filing_date, category, rule_id FROM decided JOIN sector_rules USING (rule_id)
