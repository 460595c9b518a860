SELECT publication_number, filing_date FROM publications WHERE country_code = 'WO'
