-- Reviews of each release's first 30 days and later ones (DuckDB).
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
releases AS (SELECT DISTINCT name, release_date FROM (SELECT name, CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN CAST(try_strptime(release_date, '%b %d, %Y') AS DATE)
            WHEN regexp_full_match(release_date, '\d{1,2} [A-Za-z]{3}, \d{4}') THEN CAST(try_strptime(release_date, '%d %b, %Y') AS DATE)
            WHEN regexp_full_match(release_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN CAST(try_strptime(release_date, '%B %d, %Y') AS DATE)
       END AS release_date FROM game_catalog) WHERE release_date IS NOT NULL),
owned AS (SELECT r.*, (SELECT max(release_date) FROM releases WHERE name = r.game_name AND release_date <= r.d) AS release_date FROM dated r WHERE d IS NOT NULL),
flagged AS (SELECT *, d - release_date < 30 AS launch, CASE recommendation WHEN 'Recommended' THEN 1.0 WHEN 'Not Recommended' THEN 0.0 END AS good FROM owned)
SELECT name, releases.release_date, count(f.d) FILTER (launch) AS launch_reviews, avg(good) FILTER (launch) AS launch_share,
       count(f.d) FILTER (NOT launch) AS later_reviews, avg(good) FILTER (NOT launch) AS later_share
FROM releases LEFT JOIN flagged f ON f.game_name = name AND f.release_date = releases.release_date GROUP BY name, releases.release_date
