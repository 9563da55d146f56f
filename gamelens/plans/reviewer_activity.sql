-- Per reviewer handle: reviews, games and posting span (DuckDB).
WITH dated AS (SELECT username, game_name, CAST(coalesce(
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}') THEN try_strptime(date, '%B %-d %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4} [0-9]{2} [0-9]{2}') THEN try_strptime(date, '%Y %m %d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [0-9]{2} [0-9]{4}') THEN try_strptime(date, '%-d %m %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') THEN try_strptime(date, '%-d %B, %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+') THEN try_strptime(date || ' 2024', '%-d %B %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}') THEN try_strptime(date || ' 2024', '%B %-d %Y') END) AS DATE) AS review_date FROM game_reviews WHERE username IS NOT NULL)
SELECT username, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT game_name) AS BIGINT) AS games,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM dated GROUP BY username
