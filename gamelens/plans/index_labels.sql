-- Labels numbered by falling frequency (DuckDB).
WITH c AS (SELECT recommendation, count(*) AS n FROM game_reviews
           WHERE review IS NOT NULL AND recommendation IS NOT NULL GROUP BY 1)
SELECT recommendation, CAST(n AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY n DESC, recommendation ASC) - 1 AS DOUBLE) AS index FROM c
