-- Display cards of catalog rows holding 'co-op' (DuckDB).
SELECT name, short_description, genres, developer, publisher, release_date, overall_player_rating, number_of_reviews_from_purchased_people, number_of_english_reviews, link, CASE WHEN regexp_extract(link, '/app/([0-9]+)/', 1) <> '' THEN replace('https://img.example.net/apps/{id}/header.jpg', '{id}', regexp_extract(link, '/app/([0-9]+)/', 1)) ELSE 'https://img.example.net/none.png' END AS imgSrc FROM game_catalog WHERE (contains(name, 'co-op') OR contains(short_description, 'co-op') OR contains(long_description, 'co-op') OR contains(genres, 'co-op') OR contains(developer, 'co-op') OR contains(publisher, 'co-op'))
