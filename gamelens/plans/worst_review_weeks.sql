-- The seven days with the most negative reviews of each game (DuckDB).
WITH latest AS (SELECT review_id, arg_max(game_name, scraped_at) AS game_name, arg_max({'v': date}, scraped_at).v AS date,
                       arg_max({'v': recommendation}, scraped_at).v AS recommendation FROM game_reviews GROUP BY 1),
dated AS (SELECT game_name, recommendation, CAST(coalesce(
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}') THEN try_strptime(date, '%B %-d %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4} [0-9]{2} [0-9]{2}') THEN try_strptime(date, '%Y %m %d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [0-9]{2} [0-9]{4}') THEN try_strptime(date, '%-d %m %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') THEN try_strptime(date, '%-d %B, %Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+') THEN try_strptime(date || ' 2024', '%-d %B %Y') END,
    CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}') THEN try_strptime(date || ' 2024', '%B %-d %Y') END) AS DATE) AS d FROM latest),
starts AS (SELECT DISTINCT game_name, d FROM dated WHERE d IS NOT NULL AND recommendation = 'Not Recommended'),
spans AS (SELECT s.game_name, s.d AS first_day, count(*) FILTER (recommendation = 'Not Recommended') AS complaints, count(*) AS reviews
          FROM starts s JOIN dated r ON r.game_name = s.game_name AND r.d BETWEEN s.d AND s.d + 6 GROUP BY 1, 2),
totals AS (SELECT game_name, count(*) AS all_complaints FROM dated WHERE d IS NOT NULL AND recommendation = 'Not Recommended' GROUP BY 1)
SELECT game_name, first_day, complaints, reviews, all_complaints FROM spans JOIN totals USING (game_name)
QUALIFY row_number() OVER (PARTITION BY game_name ORDER BY complaints DESC, first_day) = 1
