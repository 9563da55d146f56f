-- Catalog rows matching LIKE '%co_op%' (DuckDB).
SELECT name, short_description, long_description, genres, developer, publisher, release_date, overall_player_rating, number_of_reviews_from_purchased_people, number_of_english_reviews, link FROM game_catalog
WHERE (name LIKE '%co_op%' ESCAPE '\' OR short_description LIKE '%co_op%' ESCAPE '\' OR long_description LIKE '%co_op%' ESCAPE '\' OR genres LIKE '%co_op%' ESCAPE '\' OR developer LIKE '%co_op%' ESCAPE '\' OR publisher LIKE '%co_op%' ESCAPE '\')
