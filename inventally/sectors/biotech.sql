-- Biotechnology: a row for each inventor country of an international publication with a matching code.
-- To define a sector of your own, edit the patterns in a copy and pass it to `run --query`.
WITH international AS (
  -- A symbol is a code without the white space that may follow its subclass.
  SELECT *, transform(ipc.code, code -> regexp_replace(code, r'^(.{4})[ \t\r\n\f]+', '$1')) AS symbols
  FROM publications
  WHERE country_code = 'WO'
),
matched AS (
  -- One rule to a line. A rule says how a symbol starts, and 0* allows leading zeros.
  SELECT *, filter(symbols, symbol -> symbol RLIKE r'(?x)^(
      A01H 0*(1/|4/)
    | A01K 0*67/
    | A61K 0*(38/|39/|48/)
    | A61K 35/(1[2-9]|[2-7][0-9])
    | C02F 0*3/34
    | C07G 0*(11/|13/|15/)
    | C07K 0*(4/|14/|16/|17/|19/)
    | C12M
    | C12N
    | C12P
    | C12Q
    | C40B (10/|40/0[2-8]|50/06)
    | G01N (27/327|33/(53|54|55|57|68|74|76|78|88|92))
    | G06F 19/(1[0-8]|2[0-4])
  )') AS matches
  FROM international
)
SELECT
  publication_number,
  application_number,
  pct_number,
  filing_date,
  explode(array_distinct(array_compact(inventor_harmonized.country_code))) AS inventor_country,
  bigint(size(array_distinct(array_compact(ipc.code)))) AS total_ipc_count,
  bigint(size(matches)) AS matched_ipc_count
FROM matched
WHERE size(matches) > 0
