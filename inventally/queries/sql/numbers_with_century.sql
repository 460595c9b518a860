-- uses: number_edits
SELECT publication_number, with_century AS edited FROM publications LEFT JOIN number_edits ON number = publication_number
