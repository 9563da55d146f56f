-- Per game label counts and recommending share (DuckDB).
SELECT game_name, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE recommendation = 'Recommended') AS BIGINT) AS recommended,
       CAST(count(*) FILTER (WHERE recommendation = 'Not Recommended') AS BIGINT) AS not_recommended,
       CASE WHEN count(*) FILTER (WHERE recommendation IN ('Recommended', 'Not Recommended')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE recommendation = 'Recommended') AS DOUBLE)
                 / count(*) FILTER (WHERE recommendation IN ('Recommended', 'Not Recommended')) END AS share
FROM game_reviews GROUP BY game_name
