-- Catalog rows holding 'co-op' (DuckDB).
SELECT name, short_description, long_description, genres, developer, publisher, release_date, overall_player_rating, number_of_reviews_from_purchased_people, number_of_english_reviews, link FROM game_catalog WHERE (contains(name, 'co-op') OR contains(short_description, 'co-op') OR contains(long_description, 'co-op') OR contains(genres, 'co-op') OR contains(developer, 'co-op') OR contains(publisher, 'co-op'))
