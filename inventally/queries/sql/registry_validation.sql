-- uses: read_registry
SELECT CASE WHEN NOT has_key THEN 'missing_key'
            WHEN ctry_code = 'NA' THEN 'country_na'
            WHEN NOT has_country THEN 'missing_country'
            WHEN inv_share IS NULL THEN 'unreadable_share'
            WHEN inv_share <= 0 THEN 'share_not_positive'
            WHEN NOT regexp_full_match(pct_nbr, 'WO[0-9]{10,}') THEN 'odd_key'
            WHEN NOT regexp_full_match(ctry_code, '[A-Z]{2}') THEN 'odd_country'
            WHEN inv_share > 1 THEN 'share_above_one'
            ELSE 'ok' END AS status,
       NOT (has_key AND has_country AND coalesce(inv_share, 0) > 0) AS quarantined,
       count(*) AS n_rows
FROM read_registry GROUP BY ALL
