-- Text and label columns of the stored reviews (DuckDB).
SELECT review, recommendation FROM game_reviews
