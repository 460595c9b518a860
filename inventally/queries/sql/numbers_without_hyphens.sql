-- uses: number_edits
SELECT publication_number, without_hyphens AS edited FROM publications LEFT JOIN number_edits ON number = publication_number
