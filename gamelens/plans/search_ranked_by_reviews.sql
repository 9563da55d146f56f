-- Games matching 'Tactics' by reviews 2023-10-01 to 2024-03-31 (DuckDB).
WITH m AS (SELECT DISTINCT name FROM game_catalog WHERE (contains(name, 'Tactics') OR contains(short_description, 'Tactics') OR contains(long_description, 'Tactics') OR contains(genres, 'Tactics') OR contains(developer, 'Tactics') OR contains(publisher, 'Tactics'))),
dated AS (SELECT game_name, CAST(coalesce(
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}') THEN try_strptime(date, '%B %-d %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4} [0-9]{2} [0-9]{2}') THEN try_strptime(date, '%Y %m %d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [0-9]{2} [0-9]{4}') THEN try_strptime(date, '%-d %m %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') THEN try_strptime(date, '%-d %B, %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+') THEN try_strptime(date || ' 2024', '%-d %B %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}') THEN try_strptime(date || ' 2024', '%B %-d %Y') END) AS DATE) AS review_date FROM game_reviews),
c AS (SELECT game_name, count(*) AS n FROM dated
      WHERE review_date BETWEEN DATE '2023-10-01' AND DATE '2024-03-31' GROUP BY 1)
SELECT m.name, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM m LEFT JOIN c ON m.name = c.game_name
