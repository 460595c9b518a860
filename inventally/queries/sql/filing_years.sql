SELECT publication_number, filing_date, CASE WHEN filing_date >= 1000 THEN left(filing_date::VARCHAR, 4)::INT END AS filing_year
FROM publications
