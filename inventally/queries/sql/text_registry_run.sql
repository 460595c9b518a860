-- uses: delivered_records, sector_keys
SELECT ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents, count(*) AS n_rows
FROM delivered_records JOIN sector_keys USING (pct_nbr)
WHERE sector = 'ict' AND inv_share > 0 AND filing_year IS NOT NULL
GROUP BY ALL
