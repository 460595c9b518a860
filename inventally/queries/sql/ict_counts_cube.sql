-- uses: bloc_rows
SELECT coalesce(r.ict_category, -1) AS ict_category, coalesce(r.bloc, 'World') AS bloc, coalesce(r.filing_year, -1) AS filing_year,
       sum(inv_share) AS fractional_patents, count(DISTINCT pct_nbr) AS n_patents
FROM bloc_rows r WHERE sector = 'ict'
GROUP BY CUBE (r.ict_category, r.bloc, r.filing_year) HAVING count(*) > 0
