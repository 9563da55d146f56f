-- Distinct catalog rows with typed genres, release date, review totals and app id (DuckDB).
SELECT name, short_description, long_description,
       list_filter(list_transform(string_split(genres, ','), lambda g: trim(g, ' ')), lambda g: g <> '') AS genres, developer, publisher,
       CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN CAST(try_strptime(release_date, '%b %d, %Y') AS DATE)
            WHEN regexp_full_match(release_date, '\d{1,2} [A-Za-z]{3}, \d{4}') THEN CAST(try_strptime(release_date, '%d %b, %Y') AS DATE)
            WHEN regexp_full_match(release_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN CAST(try_strptime(release_date, '%B %d, %Y') AS DATE)
       END AS release_date, overall_player_rating,
       CASE WHEN regexp_full_match(number_of_reviews_from_purchased_people, '(\d+|\d{1,3}(,\d{3})+)|\((\d+|\d{1,3}(,\d{3})+)\)')
            THEN TRY_CAST(regexp_replace(number_of_reviews_from_purchased_people, '[(),]', '', 'g') AS BIGINT)
       END AS number_of_reviews_from_purchased_people,
       CASE WHEN regexp_full_match(number_of_english_reviews, '(\d+|\d{1,3}(,\d{3})+)|\((\d+|\d{1,3}(,\d{3})+)\)')
            THEN TRY_CAST(regexp_replace(number_of_english_reviews, '[(),]', '', 'g') AS BIGINT)
       END AS number_of_english_reviews,
       link, TRY_CAST(nullif(regexp_extract(link, '/app/(\d+)/', 1), '') AS BIGINT) AS app_id
FROM (SELECT DISTINCT * FROM game_catalog)
