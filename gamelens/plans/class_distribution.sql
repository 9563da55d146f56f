-- Reviews with text per label (DuckDB).
SELECT recommendation, CAST(count(*) AS BIGINT) AS count FROM game_reviews
WHERE review IS NOT NULL GROUP BY recommendation
