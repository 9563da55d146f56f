-- Per game and posting month: label counts and recommending share (DuckDB).
WITH dated AS (SELECT game_name, recommendation, CAST(coalesce(
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}') THEN try_strptime(date, '%B %-d %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4} [0-9]{2} [0-9]{2}') THEN try_strptime(date, '%Y %m %d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [0-9]{2} [0-9]{4}') THEN try_strptime(date, '%-d %m %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') THEN try_strptime(date, '%-d %B, %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+') THEN try_strptime(date || ' 2024', '%-d %B %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}') THEN try_strptime(date || ' 2024', '%B %-d %Y') END) AS DATE) AS review_date FROM game_reviews)
SELECT game_name, CAST(date_trunc('month', review_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE recommendation = 'Recommended') AS BIGINT) AS recommended,
       CAST(count(*) FILTER (WHERE recommendation = 'Not Recommended') AS BIGINT) AS not_recommended,
       CASE WHEN count(*) FILTER (WHERE recommendation IN ('Recommended', 'Not Recommended')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE recommendation = 'Recommended') AS DOUBLE)
                 / count(*) FILTER (WHERE recommendation IN ('Recommended', 'Not Recommended')) END AS share
FROM dated WHERE review_date IS NOT NULL GROUP BY 1, 2
