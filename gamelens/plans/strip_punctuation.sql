-- Reviews without punctuation (DuckDB).
SELECT review_id, regexp_replace(review, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS review FROM game_reviews
