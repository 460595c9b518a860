-- uses: ict_prefixes
SELECT code,
       regexp_matches(symbol, '^(A01H0*[14]/|A01K0*67/|A61K0*(38|39|48)/|C02F0*3/34|C07G0*1[135]/|C07K0*(4|1[4679])/)')
       OR symbol[:4] IN ('C12M', 'C12N', 'C12P', 'C12Q')
       OR regexp_matches(symbol, '^(C40B(10/|50/06)|G01N(27/327|33/(53|54|55|57|68|74|76|78|88|92)))')
       OR regexp_matches(symbol, '^.{7}[0-9]{2}') AND (
            symbol[:9] BETWEEN 'A61K35/12' AND 'A61K35/79' OR symbol[:9] BETWEEN 'C40B40/02' AND 'C40B40/08'
         OR symbol[:9] BETWEEN 'G06F19/10' AND 'G06F19/18' OR symbol[:9] BETWEEN 'G06F19/20' AND 'G06F19/24'
       ) AS is_biotech,
       (SELECT arg_min(ict_group, precedence) FROM ict_prefixes p WHERE starts_with(symbol, p.loose)
          AND NOT (ict_group = 7 AND symbol[:10] IN ('G08G1/0962', 'G08G1/0969'))) AS ict_group,
       (SELECT arg_min(ict_group, precedence) FROM ict_prefixes p WHERE starts_with(symbol, p.strict)
          AND NOT (ict_group = 7 AND symbol[:10] IN ('G08G1/0962', 'G08G1/0969'))) AS strict_group
FROM (
  SELECT DISTINCT entry.code AS code, regexp_replace(entry.code, '^(.{4})[ \t\r\n\f]+', '\1') AS symbol
  FROM (SELECT unnest(ipc) AS entry FROM publications UNION ALL SELECT unnest(ipc) FROM publication_changes)
  WHERE entry.code IS NOT NULL
)
