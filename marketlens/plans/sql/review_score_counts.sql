SELECT review_score, count(*) AS n FROM c_reviews WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1
