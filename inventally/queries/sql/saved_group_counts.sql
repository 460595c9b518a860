-- uses: ict_group_counts
SELECT ict_category AS category, * EXCLUDE (ict_category), ict_category::VARCHAR AS category_slug FROM ict_group_counts
