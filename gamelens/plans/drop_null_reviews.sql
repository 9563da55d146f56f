-- Reviews with text (DuckDB).
SELECT review_id, game_name, review, recommendation, date, username, hours_played, helpful, scraped_at FROM game_reviews WHERE review IS NOT NULL
