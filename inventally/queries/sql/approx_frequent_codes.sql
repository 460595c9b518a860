-- uses: wo_codes
SELECT code, count(*) AS approx_entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM wo_codes WHERE NOT is_biotech AND ict_group IS NULL
GROUP BY code QUALIFY 500 * approx_entries >= total_entries
