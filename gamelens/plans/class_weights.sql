-- Training weight of every review's class (DuckDB).
SELECT review_id, recommendation,
       CAST(CASE WHEN recommendation = 'Recommended' THEN 0.15 ELSE 0.85 END AS DOUBLE) AS class_weight FROM game_reviews
