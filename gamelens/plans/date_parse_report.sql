-- Rows per accepted date format (DuckDB).
WITH labels(pattern) AS (VALUES ('MMMM d, yyyy'), ('MMMM d yyyy'), ('yyyy MM dd'), ('d MM yyyy'),
  ('yyyy-MM-dd'), ('d MMMM, yyyy'), ('d MMMM'), ('MMMM d'), ('unparsed'), ('null')),
counted AS (SELECT CASE WHEN date IS NULL THEN 'null'
    WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') AND try_strptime(date, '%B %-d, %Y') IS NOT NULL THEN 'MMMM d, yyyy'
    WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}') AND try_strptime(date, '%B %-d %Y') IS NOT NULL THEN 'MMMM d yyyy'
    WHEN regexp_full_match(date, '[0-9]{4} [0-9]{2} [0-9]{2}') AND try_strptime(date, '%Y %m %d') IS NOT NULL THEN 'yyyy MM dd'
    WHEN regexp_full_match(date, '[0-9]{1,2} [0-9]{2} [0-9]{4}') AND try_strptime(date, '%-d %m %Y') IS NOT NULL THEN 'd MM yyyy'
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
    WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') AND try_strptime(date, '%-d %B, %Y') IS NOT NULL THEN 'd MMMM, yyyy'
    WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+') AND try_strptime(date || ' 2024', '%-d %B %Y') IS NOT NULL THEN 'd MMMM'
    WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}') AND try_strptime(date || ' 2024', '%B %-d %Y') IS NOT NULL THEN 'MMMM d'
    ELSE 'unparsed' END AS pattern, count(*) AS n FROM game_reviews GROUP BY 1)
SELECT l.pattern, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM labels l LEFT JOIN counted c USING (pattern)
