SELECT code, r.*
FROM (SELECT DISTINCT entry.code AS code FROM (SELECT unnest(ipc) AS entry FROM publications WHERE country_code = 'WO'))
JOIN sector_rules r ON CASE WHEN starts_with(code, subclass) THEN regexp_matches(
  code[length(subclass) + 1:], '^[ \t\r\n\f]*' || if(skip_zeros, '0*', '') || regexp_escape(group_prefix)
) END
