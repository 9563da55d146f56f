-- Each game's ten reviews with the most helpful votes, in their latest version (DuckDB).
WITH latest AS (SELECT unnest(arg_max(r, r.scraped_at)) FROM game_reviews AS r GROUP BY r.review_id)
SELECT game_name, CAST(row_number() OVER (PARTITION BY game_name ORDER BY helpful DESC NULLS LAST, review_id) AS INT) AS rank,
       review_id, review, recommendation, helpful, hours_played
FROM latest WHERE review IS NOT NULL QUALIFY rank <= 10
