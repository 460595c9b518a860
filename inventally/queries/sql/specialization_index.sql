-- uses: counted_rows
WITH shares AS (
  SELECT *, fractional_patents / sum(fractional_patents) OVER (PARTITION BY field, period_start) AS field_share
  FROM (
    SELECT if(sector = 'ict', 'ict_' || ict_category, sector) AS field, inventor_country,
           filing_year // 5 * 5 AS period_start, sum(inv_share) AS fractional_patents
    FROM counted_rows GROUP BY ALL
  )
)
SELECT s.*, s.field_share / b.field_share AS advantage
FROM shares s LEFT JOIN (FROM shares WHERE field = 'all') b USING (inventor_country, period_start)
WHERE s.field <> 'all'
