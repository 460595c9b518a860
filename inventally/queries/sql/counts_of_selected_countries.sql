-- uses: ict_counts
SELECT * FROM ict_counts WHERE inventor_country IN ('CN', 'US', 'JP', 'UK')
