-- uses: counted_rows, patent_subclasses
SELECT coalesce(subclass, 'none') AS subclass, inventor_country, filing_year,
       sum(inv_share / coalesce(n_subclasses, 1)) AS fractional_patents
FROM counted_rows LEFT JOIN patent_subclasses USING (pct_nbr)
WHERE sector = 'all' GROUP BY ALL
