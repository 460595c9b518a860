-- uses: bloc_rows
SELECT sector, filing_year,
       sum(if(bloc = 'US', inv_share, 0)) AS us, sum(if(bloc = 'JP', inv_share, 0)) AS jp,
       sum(if(bloc = 'CN', inv_share, 0)) AS cn, sum(if(bloc = 'UK', inv_share, 0)) AS uk,
       sum(if(bloc = 'EU27', inv_share, 0)) AS eu27, sum(if(bloc = 'Rest of World', inv_share, 0)) AS rest_of_world
FROM bloc_rows GROUP BY ALL
