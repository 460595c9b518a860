-- uses: read_registry
SELECT share_text AS inv_share, count(*) AS n_rows, r.inv_share AS share FROM read_registry r GROUP BY ALL
