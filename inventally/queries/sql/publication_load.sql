SELECT CASE WHEN coalesce(publication_number, '') = '' THEN 'no_number'
            WHEN regexp_full_match(country_code, '[A-Z]{2}') THEN country_code
            ELSE 'bad_authority' END AS destination,
       count(*) AS n_rows,
       count(DISTINCT nullif(publication_number, '')) AS n_numbers,
       coalesce(sum(len([entry FOR entry IN ipc IF entry.code IS NOT NULL])), 0)::BIGINT AS n_codes,
       count(*) FILTER (filing_date IS NULL OR filing_date = 0) AS n_undated
FROM publications GROUP BY ALL
