-- Numeric label of every review (DuckDB).
SELECT review_id, recommendation,
       CAST(CASE WHEN recommendation = 'Recommended' THEN 0.0 ELSE 1.0 END AS DOUBLE) AS label FROM game_reviews
