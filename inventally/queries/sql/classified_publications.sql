-- uses: publication_categories
SELECT * FROM publication_categories WHERE ict_category IS NOT NULL
