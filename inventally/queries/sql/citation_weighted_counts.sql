-- uses: citations, counted_rows
SELECT sector, inventor_country, filing_year, sum(inv_share) AS fractional_patents,
       sum(inv_share * coalesce(n, 0)) AS fractional_citations, sum(if(n > 0, inv_share, 0)) AS cited_patents
FROM counted_rows
LEFT JOIN (SELECT cited, count(*) AS n FROM citations WHERE years_later BETWEEN 0 AND 5 GROUP BY ALL) ON cited = pct_nbr
WHERE sector <> 'all' GROUP BY ALL
