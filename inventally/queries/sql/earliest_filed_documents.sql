-- uses: key_candidates
SELECT DISTINCT ON (pct_nbr) * FROM key_candidates ORDER BY filing_date, publication_number, ict_category
