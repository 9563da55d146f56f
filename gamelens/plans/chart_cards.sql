-- Action / Sales top 16 with catalog cards (DuckDB).
WITH chart AS (SELECT rank, game_name FROM game_rankings
               WHERE genre = 'Action' AND rank_type = 'Sales' AND rank BETWEEN 1 AND 16),
cards AS (SELECT DISTINCT name, short_description, long_description, genres, developer, publisher, release_date, overall_player_rating, number_of_reviews_from_purchased_people, number_of_english_reviews, link FROM game_catalog)
SELECT c.rank, c.game_name, k.short_description, k.genres, k.developer, k.publisher, k.link,
       CASE WHEN k.name IS NULL THEN NULL ELSE CASE WHEN regexp_extract(k.link, '/app/([0-9]+)/', 1) <> '' THEN replace('https://img.example.net/apps/{id}/header.jpg', '{id}', regexp_extract(k.link, '/app/([0-9]+)/', 1)) ELSE 'https://img.example.net/none.png' END END AS imgSrc
FROM chart c LEFT JOIN cards k ON c.game_name = k.name
