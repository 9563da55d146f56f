-- Per chart rank checks (DuckDB).
WITH lines AS (
  SELECT genre, rank_type, count(*) AS lines,
         count(*) FILTER (WHERE rank IS NULL) AS null_ranks,
         count(*) FILTER (WHERE rank < 1 OR rank > 40) AS out_of_range
  FROM game_rankings GROUP BY 1, 2),
d AS (SELECT DISTINCT game_name, genre, rank_type, rank FROM game_rankings),
dl AS (SELECT genre, rank_type, count(*) AS n FROM d GROUP BY 1, 2),
rr AS (SELECT genre, rank_type, count(*) AS n FROM
        (SELECT genre, rank_type, rank FROM d WHERE rank IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2)
       GROUP BY 1, 2),
mt AS (SELECT genre, rank_type, count(DISTINCT game_name) AS n FROM game_rankings r
       WHERE NOT EXISTS (SELECT 1 FROM game_catalog g WHERE g.name = r.game_name) GROUP BY 1, 2)
SELECT l.genre, l.rank_type, CAST(l.lines AS BIGINT) AS lines, CAST(l.null_ranks AS BIGINT) AS null_ranks,
       CAST(l.out_of_range AS BIGINT) AS out_of_range, CAST(l.lines - dl.n AS BIGINT) AS repeated_lines,
       CAST(coalesce(rr.n, 0) AS BIGINT) AS repeated_ranks, CAST(coalesce(mt.n, 0) AS BIGINT) AS missing_titles
FROM lines l JOIN dl USING (genre, rank_type) LEFT JOIN rr USING (genre, rank_type)
LEFT JOIN mt USING (genre, rank_type)
