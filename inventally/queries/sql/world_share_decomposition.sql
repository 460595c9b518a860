-- uses: subclass_counts
WITH cells AS (
  SELECT *, n / sum(n) OVER (PARTITION BY period_start) AS of_world,
         n / sum(n) OVER (PARTITION BY period_start, subclass) AS of_subclass
  FROM (
    SELECT filing_year // 5 * 5 AS period_start, subclass, inventor_country, sum(fractional_patents) AS n
    FROM subclass_counts GROUP BY ALL
  )
), earlier AS (
  SELECT * REPLACE (period_start + 5 AS period_start) FROM cells
), mix AS (
  SELECT period_start, subclass, sum(of_world) AS weight FROM cells GROUP BY ALL
)
SELECT period_start, inventor_country, sum(b) AS share_before, sum(e) AS share_expected, sum(a) AS share_after
FROM (
  SELECT period_start, inventor_country, of_world AS b, 0 AS e, 0 AS a FROM earlier
  UNION ALL SELECT period_start, inventor_country, 0, 0, of_world FROM cells
  UNION ALL SELECT period_start, inventor_country, 0, weight * of_subclass, 0 FROM earlier JOIN mix USING (period_start, subclass)
  UNION ALL SELECT period_start, inventor_country, 0, of_world, 0 FROM cells ANTI JOIN earlier USING (period_start, subclass)
)
WHERE period_start IN (SELECT period_start FROM cells INTERSECT SELECT period_start FROM earlier)
GROUP BY ALL
