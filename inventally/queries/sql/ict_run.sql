-- uses: ict_counts, ict_group_counts
SELECT * FROM ict_group_counts UNION ALL SELECT 0, * FROM ict_counts
