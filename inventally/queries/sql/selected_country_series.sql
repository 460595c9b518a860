-- uses: biotech_run
SELECT filing_year,
       sum(if(inventor_country = 'CN', fractional_patents, 0)) AS cn,
       sum(if(inventor_country = 'US', fractional_patents, 0)) AS us,
       sum(if(inventor_country = 'JP', fractional_patents, 0)) AS jp,
       sum(if(inventor_country = 'UK', fractional_patents, 0)) AS uk
FROM biotech_run WHERE inventor_country IN ('CN', 'US', 'JP', 'UK') GROUP BY ALL
