SELECT number,
       regexp_replace(regexp_replace(number, '^WO-([789])', 'WO-19\1'), '^WO-0', 'WO-200') AS with_century,
       replace(with_century, '-', '') AS without_hyphens,
       regexp_extract(without_hyphens, '^[^A]*') AS without_kind,
       CASE WHEN length(without_kind) = 11 THEN without_kind[:6] || '0' || without_kind[7:] ELSE without_kind END AS padded,
       CASE WHEN length(padded) >= 10 THEN padded END AS pct_nbr
FROM (
  SELECT publication_number AS number FROM publications
  UNION SELECT unnest(cited_numbers) FROM publications
  UNION SELECT publication_number FROM publication_changes
)
