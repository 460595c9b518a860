-- uses: clean_energy_extract, number_edits
SELECT pct_nbr, publication_number, filing_date,
       CASE WHEN filing_date >= 1000 THEN left(filing_date::VARCHAR, 4)::INT END AS filing_year, energy_class
FROM clean_energy_extract JOIN number_edits ON number = publication_number
WHERE pct_nbr IS NOT NULL AND filing_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pct_nbr ORDER BY publication_number, filing_date, energy_class NULLS LAST) = 1
