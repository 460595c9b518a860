-- Information and communication technology: the international publications in any of thirteen groups.
-- To define a sector of your own, edit the patterns in a copy and pass it to `run --query`.
WITH international AS (
  -- A symbol is a code without the white space that may follow its subclass.
  SELECT *, transform(ipc.code, code -> regexp_replace(code, r'^(.{4})[ \t\r\n\f]+', '$1')) AS symbols
  FROM publications
  WHERE country_code = 'WO'
),
grouped AS (
  -- A rule says how a symbol starts. A symbol belongs to the first group that takes it, so their order matters.
  SELECT publication_number, filing_date, transform(symbols, symbol -> CASE
    -- Security
    WHEN symbol RLIKE r'(?x)^(
      G06F(12/14|21) | G06K19 | G06Q20 | G07F(7/08|7/12) | G07G(1/12|1/14) | G09C | G11C8/20 | H04K
      | H04L(9|12/14) | H04M(1/66|1/67|1/68|1/69|1/70|1/727) | H04N(7/167|7/171) | H04W(4/24|12)
    )' THEN 3
    -- Mobile communication
    WHEN symbol RLIKE r'(?x)^( H04B7/ | H04W )' THEN 2
    -- High-speed network
    WHEN symbol RLIKE r'(?x)^(
      H03K | H03L | H03M | H04B(1/00|1/68|1/69|1/71|1/72|3|17) | H04H | H04J | H04L | H04M(3|13|19|99) | H04Q
    )' THEN 1
    -- Sensor and device network
    WHEN symbol RLIKE r'(?x)^(
      G08B(1/08|3/10|5/|7/06|13/18|13/19|13/22|25|26|27) | G08C | G08G(1/01|1/06) | H04B(1/59|5)
    )' THEN 4
    -- High-speed computing
    WHEN symbol RLIKE r'(?x)^( G06F(5|7|9|11|13|15/00|15/16|15/17|15/18|15/76|15/82) )' THEN 5
    -- Large-capacity storage
    WHEN symbol RLIKE r'(?x)^( G06F(3/06|3/08|12) | G06K(1|7|13) | G11B | G11C | H04N(5/78|5/90) )' THEN 6
    -- Large-capacity information analysis
    WHEN symbol RLIKE r'(?x)^( G06F(17/00|17/10|17/30|17/40|17/50|19) | G06Q(10|30|40|50|90|99) | G08G )'
      AND symbol NOT RLIKE r'^G08G(1/0962|1/0969)' THEN 7
    -- Cognition and meaning understanding
    WHEN symbol RLIKE r'(?x)^( G06F(17/20|17/28) | G06K9 | G06T7 | G10L(13/027|15|17|25/63|25/66) )' THEN 8
    -- Human interface
    WHEN symbol RLIKE r'(?x)^(
      G06F(3/01|3/0489|3/14|3/153|3/16) | G06K11 | G06T11/80 | G08G1/0962 | G09B(5|7|9) | H04M1
    )' THEN 9
    -- Imaging and sound
    WHEN symbol RLIKE r'(?x)^( G06T | G09G | G10L | H04N | H04R | H04S )' THEN 10
    -- Information communication device
    WHEN symbol RLIKE r'(?x)^(
      B81B7/02 | B82Y10 | G02B6 | G02F | H01B11 | H01L(21|25|27|29|33|43) | H01P | H01Q | H01S5
      | H03B | H03C | H03D | H03F | H03G | H03H | H03J
    )' THEN 11
    -- Electronic measurement
    WHEN symbol RLIKE r'(?x)^( G01S | G01V(3|8|15) )' THEN 12
    -- Others
    WHEN symbol RLIKE r'(?x)^(
      G06E | G06F(1|3/00|3/05|3/09|3/12|3/13|3/18) | G06G7 | G06J | G06K(15|17) | G06N | H04M(15|17)
    )' THEN 13
  END) AS groups
  FROM international
)
-- A publication belongs to the lowest group of its codes, and gives no row if it has none.
SELECT publication_number, filing_date, explode(array_compact(array(array_min(groups)))) AS ict_category
FROM grouped
