-- uses: rule_sector_extract
WITH matched AS (SELECT DISTINCT publication_number, filing_date, ipc, copies, rule_id FROM code_lists JOIN rule_matches USING (code))
SELECT rule_id, sector,
       (SELECT count(*) FROM rule_matches m WHERE m.rule_id = r.rule_id) AS n_codes,
       coalesce((SELECT sum(copies) FROM matched m WHERE m.rule_id = r.rule_id), 0)::BIGINT AS n_publications,
       (SELECT count(*) FROM rule_sector_extract e WHERE e.rule_id = r.rule_id) AS n_decided
FROM sector_rules r
