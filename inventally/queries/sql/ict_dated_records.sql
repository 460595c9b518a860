-- uses: ict_linked_records
SELECT * FROM ict_linked_records WHERE filing_year IS NOT NULL
