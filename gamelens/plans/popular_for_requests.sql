-- Ten most reviewed games for every valid logged popularity request (DuckDB).
WITH q AS (SELECT request_id, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
           FROM search_requests WHERE route = 'popular'),
v AS (SELECT * FROM q WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
dated AS (SELECT game_name, CAST(coalesce(
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}') THEN try_strptime(date, '%B %-d %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4} [0-9]{2} [0-9]{2}') THEN try_strptime(date, '%Y %m %d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [0-9]{2} [0-9]{4}') THEN try_strptime(date, '%-d %m %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') THEN try_strptime(date, '%-d %B, %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+') THEN try_strptime(date || ' 2024', '%-d %B %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}') THEN try_strptime(date || ' 2024', '%B %-d %Y') END) AS DATE) AS review_date FROM game_reviews),
daily AS (SELECT game_name, review_date, count(*) AS n FROM dated WHERE review_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT v.request_id, daily.game_name, sum(daily.n) AS n FROM v JOIN daily
      ON daily.review_date BETWEEN v.s AND v.e GROUP BY 1, 2),
ranked AS (SELECT request_id, game_name, n,
                  row_number() OVER (PARTITION BY request_id ORDER BY n DESC, game_name ASC) AS pos FROM c)
SELECT request_id, CAST(pos AS INTEGER) AS position, game_name, CAST(n AS BIGINT) AS count
FROM ranked WHERE pos <= 10
