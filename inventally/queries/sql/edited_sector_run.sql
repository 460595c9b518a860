-- uses: counted_rows
WITH symbols AS (
  SELECT publication_number, pct_nbr, filing_date, ipc, inventor_countries,
         regexp_replace(entry.code, '^(.{4})[ \t\r\n\f]+', '\1') AS symbol, is_biotech, ict_group
  FROM (SELECT *, unnest(ipc) AS entry FROM wo_documents) JOIN code_verdicts ON code = entry.code
), edited_keys AS (
  SELECT *, CASE WHEN filing_date >= 1000 THEN left(filing_date::VARCHAR, 4)::INT END AS filing_year
  FROM (
    SELECT 'biotech' AS sector, publication_number, pct_nbr, filing_date, 0 AS ict_category FROM symbols
    WHERE len(inventor_countries) > 0 AND (is_biotech AND symbol[:4] <> 'G01N' OR symbol[:4] = 'C07K')
    UNION ALL
    SELECT 'ict', publication_number, pct_nbr, filing_date,
           min(CASE WHEN symbol LIKE 'G06F8/%' THEN 5 WHEN symbol LIKE 'G06F16/%' THEN 7 ELSE ict_group END)
    FROM symbols GROUP BY publication_number, pct_nbr, filing_date, ipc
  )
  WHERE ict_category IS NOT NULL AND pct_nbr IS NOT NULL AND filing_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sector, pct_nbr ORDER BY publication_number, filing_date, ict_category) = 1
), shipped AS (
  SELECT sector, coalesce(ict_category, 0) AS ict_category, inventor_country, filing_year, pct_nbr, sum(inv_share) AS was
  FROM counted_rows WHERE sector <> 'all' GROUP BY ALL
), edited AS (
  SELECT sector, ict_category, ctry_code AS inventor_country, filing_year, pct_nbr, sum(inv_share) AS becomes
  FROM registry_records JOIN edited_keys USING (pct_nbr) WHERE inv_share > 0 AND filing_year IS NOT NULL GROUP BY ALL
)
SELECT sector, ict_category, inventor_country, filing_year,
       coalesce(sum(was), 0) AS fractional_shipped, coalesce(sum(becomes), 0) AS fractional_edited,
       count(*) - count(was) AS n_entered, count(*) - count(becomes) AS n_left
FROM shipped FULL JOIN edited USING (sector, ict_category, inventor_country, filing_year, pct_nbr)
GROUP BY ALL
