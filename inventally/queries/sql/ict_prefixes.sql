SELECT precedence, ict_group, loose,
       CASE WHEN length(loose) > 4 AND NOT contains(loose, '/') THEN loose || '/' ELSE loose END AS strict
FROM (
  SELECT precedence, ict_group, unnest(regexp_split_to_array(prefixes, '\s+')) AS loose
  FROM (VALUES
    (1, 3, 'G06F12/14 G06F21 G06K19 G06Q20 G07F7/08 G07F7/12 G07G1/12 G07G1/14 G09C G11C8/20 H04K H04L9 H04L12/14
            H04M1/66 H04M1/67 H04M1/68 H04M1/69 H04M1/70 H04M1/727 H04N7/167 H04N7/171 H04W4/24 H04W12'),
    (2, 2, 'H04B7/ H04W'),
    (3, 1, 'H03K H03L H03M H04B1/00 H04B1/68 H04B1/69 H04B1/71 H04B1/72 H04B3 H04B17 H04H H04J H04L
            H04M3 H04M13 H04M19 H04M99 H04Q'),
    (4, 4, 'G08B1/08 G08B3/10 G08B5/ G08B7/06 G08B13/18 G08B13/19 G08B13/22 G08B25 G08B26 G08B27 G08C
            G08G1/01 G08G1/06 H04B1/59 H04B5'),
    (5, 5, 'G06F5 G06F7 G06F9 G06F11 G06F13 G06F15/00 G06F15/16 G06F15/17 G06F15/18 G06F15/76 G06F15/82'),
    (6, 6, 'G06F3/06 G06F3/08 G06F12 G06K1 G06K7 G06K13 G11B G11C H04N5/78 H04N5/90'),
    (7, 7, 'G06F17/00 G06F17/10 G06F17/30 G06F17/40 G06F17/50 G06F19 G06Q10 G06Q30 G06Q40 G06Q50 G06Q90 G06Q99 G08G'),
    (8, 8, 'G06F17/20 G06F17/28 G06K9 G06T7 G10L13/027 G10L15 G10L17 G10L25/63 G10L25/66'),
    (9, 9, 'G06F3/01 G06F3/0489 G06F3/14 G06F3/153 G06F3/16 G06K11 G06T11/80 G08G1/0962 G09B5 G09B7 G09B9 H04M1'),
    (10, 10, 'G06T G09G G10L H04N H04R H04S'),
    (11, 11, 'B81B7/02 B82Y10 G02B6 G02F H01B11 H01L21 H01L25 H01L27 H01L29 H01L33 H01L43 H01P H01Q H01S5
              H03B H03C H03D H03F H03G H03H H03J'),
    (12, 12, 'G01S G01V3 G01V8 G01V15'),
    (13, 13, 'G06E G06F1 G06F3/00 G06F3/05 G06F3/09 G06F3/12 G06F3/13 G06F3/18 G06G7 G06J G06K15 G06K17 G06N
              H04M15 H04M17')
  ) AS groups(precedence, ict_group, prefixes)
)
