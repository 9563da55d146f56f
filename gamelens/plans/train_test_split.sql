-- Seeded md5 split of every review id (DuckDB).
SELECT review_id, CASE WHEN substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) < 'cccccccd'
                       THEN 'train' ELSE 'test' END AS split FROM game_reviews
