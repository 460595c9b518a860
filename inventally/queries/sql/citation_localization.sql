-- uses: citations, counted_rows, patent_subclasses
WITH places AS MATERIALIZED (
  SELECT level, pct_nbr, place, sum(share) / sum(sum(share)) OVER (PARTITION BY level, pct_nbr) AS weight
  FROM (
    SELECT 'country' AS level, pct_nbr, unified_country AS place, inv_share AS share FROM counted_rows WHERE sector = 'all'
    UNION ALL
    SELECT 'region', pct_nbr, up_reg_code, inv_share * if(reg_share > 0, reg_share, 1)
    FROM counted_rows JOIN inventor_regions USING (reg_code) WHERE sector = 'all' AND up_reg_code <> 'unknown'
  ) WHERE share > 0 GROUP BY level, pct_nbr, place
), participants AS MATERIALIZED (
  SELECT level, pct_nbr, patent_year, min(subclass) AS subclass FROM places JOIN patent_subclasses USING (pct_nbr) GROUP BY ALL
), compared AS MATERIALIZED (
  SELECT a.level, citing, cited, years_later, c.pct_nbr AS other
  FROM citations
  JOIN participants a ON a.pct_nbr = citing
  JOIN participants b ON b.pct_nbr = cited AND b.level = a.level
  JOIN participants c ON c.level = a.level AND c.patent_year = a.patent_year AND c.subclass = a.subclass
  WHERE c.pct_nbr <> cited
), products AS (
  SELECT p.level, cited, other, sum(x.weight * y.weight) AS overlap
  FROM (SELECT DISTINCT level, cited, other FROM compared) p
  JOIN places y ON y.level = p.level AND y.pct_nbr = other
  LEFT JOIN places x ON x.level = p.level AND x.pct_nbr = cited AND x.place = y.place
  GROUP BY ALL
)
SELECT level, years_later AS lag_years, count(*) AS n_citations, avg(observed) AS observed_overlap, avg(control) AS control_overlap
FROM (
  SELECT level, citing, cited, years_later, max(coalesce(overlap, 0)) FILTER (other = citing) AS observed,
         avg(coalesce(overlap, 0)) FILTER (other <> citing) AS control
  FROM compared LEFT JOIN products USING (level, cited, other) GROUP BY ALL
)
WHERE control IS NOT NULL GROUP BY ALL
