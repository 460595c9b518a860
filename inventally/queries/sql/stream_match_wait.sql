-- uses: described_changes, delivered_records
SELECT change_id, c.pct_nbr, count(d.pct_nbr) AS n_rows,
       min(epoch_us(delivered_at) - epoch_us(changed_at)) // 3600000000 AS wait_hours
FROM described_changes c LEFT JOIN delivered_records d
  ON d.pct_nbr = c.pct_nbr AND epoch_us(delivered_at) - epoch_us(changed_at) BETWEEN 0 AND 2160 * 3600000000
WHERE change_type <> 'delete' AND country_code = 'WO' AND c.pct_nbr IS NOT NULL
GROUP BY ALL
