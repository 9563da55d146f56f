-- Requests and catalog hits per logged keyword (DuckDB).
WITH k AS (SELECT keyword, count(*) AS requests FROM search_requests
           WHERE route = 'search' AND keyword IS NOT NULL GROUP BY 1),
h AS (SELECT k.keyword, count(g.name) AS hits FROM k LEFT JOIN game_catalog g ON (contains(g.name, k.keyword) OR contains(g.short_description, k.keyword) OR contains(g.long_description, k.keyword) OR contains(g.genres, k.keyword) OR contains(g.developer, k.keyword) OR contains(g.publisher, k.keyword))
      GROUP BY 1)
SELECT k.keyword, CAST(k.requests AS BIGINT) AS requests, CAST(h.hits AS BIGINT) AS hits
FROM k JOIN h USING (keyword)
