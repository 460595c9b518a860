-- uses: linked_inventors
SELECT sector,
       (SELECT count(*) FROM sector_keys k WHERE k.sector = s.sector) AS n_pct_unique,
       (SELECT count(*) FROM linked_inventors l WHERE l.sector = s.sector) AS n_registry_rows_kept,
       (SELECT count(DISTINCT ict_category) FROM linked_inventors l WHERE l.sector = s.sector)::INT AS n_category_outputs
FROM (VALUES ('biotech'), ('ict')) AS s(sector)
