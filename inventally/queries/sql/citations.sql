-- uses: all_patents
SELECT DISTINCT a.pct_nbr AS citing, b.pct_nbr AS cited, a.filing_year - b.filing_year AS years_later
FROM (SELECT pct_nbr, unnest(cited_numbers) AS number FROM wo_documents) d
JOIN number_edits n USING (number)
JOIN all_patents a ON a.pct_nbr = d.pct_nbr
JOIN all_patents b ON b.pct_nbr = n.pct_nbr
WHERE a.pct_nbr <> b.pct_nbr
