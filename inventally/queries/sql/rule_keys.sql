-- uses: rule_sector_extract, number_edits
SELECT sector, category, pct_nbr, CASE WHEN filing_date >= 1000 THEN left(filing_date::VARCHAR, 4)::INT END AS filing_year
FROM rule_sector_extract JOIN number_edits ON number = publication_number
WHERE pct_nbr IS NOT NULL AND filing_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sector, pct_nbr ORDER BY publication_number, filing_date, rule_id) = 1
