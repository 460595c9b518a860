-- uses: sector_audits
SELECT sector, filing_year,
       count(DISTINCT pct_nbr) FILTER (NOT matched) AS n_unmatched, count(DISTINCT pct_nbr) FILTER (matched) AS n_matched
FROM sector_audits GROUP BY ALL
