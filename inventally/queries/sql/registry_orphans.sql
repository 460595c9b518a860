-- uses: registry_clean, all_patents
SELECT pct_nbr, n_rows,
       CASE WHEN pct_nbr IN (SELECT pct_nbr FROM wo_documents) THEN 'null_date'
            WHEN pct_nbr IN (SELECT pct_nbr FROM described_publications) THEN 'other_authority'
            WHEN translate(trim(pct_nbr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                 IN (SELECT pct_nbr FROM all_patents) THEN 'spelling'
            ELSE 'no_publication' END AS reason
FROM (SELECT pct_nbr, count(*) AS n_rows FROM registry_clean ANTI JOIN all_patents USING (pct_nbr) GROUP BY ALL)
