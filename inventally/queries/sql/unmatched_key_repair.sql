-- uses: registry_records, all_patents
SELECT k.pct_nbr, count(DISTINCT r.pct_nbr) AS n_candidates, if(n_candidates = 1, min(r.pct_nbr), NULL) AS proposed_pct_nbr
FROM (FROM all_patents ANTI JOIN registry_records USING (pct_nbr)) k
JOIN wo_documents d ON d.pct_nbr = k.pct_nbr
LEFT JOIN registry_records r ON r.intl_appln_nr = nullif(d.pct_number, '')
GROUP BY k.pct_nbr
