-- uses: sector_rankings
SELECT country, fractional_total, fractional_recent FROM sector_rankings WHERE sector = 'ict'
