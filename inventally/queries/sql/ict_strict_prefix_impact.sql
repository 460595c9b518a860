-- uses: wo_documents
SELECT coalesce(ict_category, 0) AS loose_category, coalesce(strict_category, 0) AS strict_category, count(*) AS n_publications
FROM wo_documents GROUP BY ALL
