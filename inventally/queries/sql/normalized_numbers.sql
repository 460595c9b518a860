-- uses: number_edits
SELECT publication_number, pct_nbr FROM publications LEFT JOIN number_edits ON number = publication_number
