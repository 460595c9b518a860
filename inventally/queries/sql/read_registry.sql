-- uses: missing_tokens
SELECT * EXCLUDE (inv_share, reg_share), r.inv_share AS share_text,
       coalesce(pct_nbr, '') NOT IN (FROM missing_tokens) AS has_key,
       coalesce(ctry_code, '') NOT IN (FROM missing_tokens) AS has_country,
       CASE WHEN regexp_full_match(r.inv_share, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
             AND isfinite(try_cast(r.inv_share AS DOUBLE)) THEN try_cast(r.inv_share AS DOUBLE) END AS inv_share,
       CASE WHEN regexp_full_match(r.reg_share, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
             AND isfinite(try_cast(r.reg_share AS DOUBLE)) THEN try_cast(r.reg_share AS DOUBLE) END AS reg_share
FROM registry r
