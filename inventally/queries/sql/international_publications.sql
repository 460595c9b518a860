SELECT publication_number, filing_date, pct_number FROM publications WHERE country_code = 'WO'
