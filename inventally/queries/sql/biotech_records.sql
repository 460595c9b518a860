-- uses: linked_inventors
SELECT pct_nbr, ctry_code, inv_share FROM linked_inventors WHERE sector = 'biotech'
