-- uses: sector_keys
SELECT pct_nbr, count(*) AS n_rows, min(s.filing_date) AS min_filing_date, max(s.filing_date) AS max_filing_date,
       count(DISTINCT s.ict_category)::INT AS n_categories, k.filing_date AS kept_filing_date, k.ict_category AS kept_category
FROM sector_sources s JOIN sector_keys k USING (sector, pct_nbr)
WHERE sector = 'ict' AND s.filing_date IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (s.filing_date, s.ict_category)) > 1
