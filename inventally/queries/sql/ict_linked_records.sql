-- uses: linked_inventors
SELECT * EXCLUDE (sector) FROM linked_inventors WHERE sector = 'ict'
