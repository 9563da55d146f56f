-- The 40 most reviewed titles of every genre that has a chart (DuckDB).
WITH listed AS (
  SELECT DISTINCT name, trim(g, ' ') AS genre FROM (SELECT name, unnest(string_split(genres, ',')) AS g FROM game_catalog)
  WHERE trim(g, ' ') <> '' AND trim(g, ' ') IN (SELECT genre FROM game_rankings)),
counts AS (SELECT game_name, count(*) AS n FROM game_reviews GROUP BY 1)
SELECT game_name, genre, 'Review' AS rank_type, CAST(row_number() OVER (PARTITION BY genre ORDER BY n DESC, game_name) AS INT) AS rank
FROM listed JOIN counts ON name = game_name QUALIFY rank <= 40
