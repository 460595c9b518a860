-- A sector defined in Spark SQL: batteries, wind turbines and solar power.
-- Solar patents have no energy_class, so they count in the sector's total only.
SELECT
  publication_number,
  filing_date,
  CASE
    WHEN exists(ipc.code, code -> startswith(code, 'H01M')) THEN 'Batteries & Cells'
    WHEN exists(ipc.code, code -> startswith(code, 'F03D')) THEN 'Wind'
  END AS energy_class
FROM publications
WHERE country_code = 'WO'
  AND exists(ipc.code, code -> left(code, 4) IN ('H01M', 'F03D', 'H02S'))
