-- uses: ict_counts
SELECT filing_year,
       sum(if(inventor_country = 'CN', fractional_patents, 0)) AS "CN",
       sum(if(inventor_country = 'DE', fractional_patents, 0)) AS "DE",
       sum(if(inventor_country = 'JP', fractional_patents, 0)) AS "JP",
       sum(if(inventor_country = 'KR', fractional_patents, 0)) AS "KR",
       sum(if(inventor_country = 'US', fractional_patents, 0)) AS "US"
FROM ict_counts GROUP BY ALL
