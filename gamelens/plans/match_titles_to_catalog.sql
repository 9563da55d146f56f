-- Titles without an exact catalog name, and the one name that has the same letters and digits (DuckDB).
WITH titles AS (
  SELECT game_name AS title, count(*) AS reviews, 0 AS chart_lines FROM game_reviews GROUP BY 1
  UNION ALL SELECT game_name, 0, count(*) FROM game_rankings GROUP BY 1),
unknown AS (
  SELECT title, regexp_replace(lower(title), '[^\p{L}\p{N}]', '', 'g') AS k, sum(reviews) AS reviews, sum(chart_lines) AS chart_lines
  FROM titles WHERE title NOT IN (SELECT name FROM game_catalog) GROUP BY 1, 2),
names AS (SELECT DISTINCT name, regexp_replace(lower(name), '[^\p{L}\p{N}]', '', 'g') AS k FROM game_catalog)
SELECT title, CASE WHEN count(name) = 1 THEN min(name) END AS catalog_name, count(name) AS candidates,
       CAST(any_value(reviews) AS BIGINT) AS reviews, CAST(any_value(chart_lines) AS BIGINT) AS chart_lines
FROM unknown LEFT JOIN names ON unknown.k = names.k AND unknown.k <> '' GROUP BY title
