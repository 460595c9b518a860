-- uses: citations, patent_subclasses
SELECT pct_nbr, filing_year,
       max(diversity) FILTER (backward) AS originality, max(diversity) FILTER (NOT backward) AS generality
FROM all_patents
LEFT JOIN (
  SELECT own AS pct_nbr, backward, 1 - sum(weight ** 2) / sum(weight) ** 2 AS diversity
  FROM (
    SELECT own, backward, subclass, sum(1 / n_subclasses) AS weight
    FROM (SELECT citing AS own, cited AS other, true AS backward FROM citations
          UNION ALL SELECT cited, citing, false FROM citations)
    JOIN patent_subclasses ON patent_subclasses.pct_nbr = other
    GROUP BY ALL
  )
  GROUP BY ALL
) USING (pct_nbr)
GROUP BY ALL
