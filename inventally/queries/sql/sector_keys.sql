-- uses: sector_sources
SELECT sector, pct_nbr, publication_number, filing_date,
       CASE WHEN filing_date >= 1000 THEN left(filing_date::VARCHAR, 4)::INT END AS filing_year, ict_category
FROM sector_sources
WHERE pct_nbr IS NOT NULL AND filing_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sector, pct_nbr ORDER BY publication_number, filing_date, ict_category) = 1
