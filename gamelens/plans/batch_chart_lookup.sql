-- Top 16 of the requested chart for every logged chart request (DuckDB).
SELECT q.request_id, g.game_name, g.rank
FROM search_requests q JOIN game_rankings g ON q.genre = g.genre AND q.rank_type = g.rank_type
WHERE q.route = 'ranking' AND g.rank BETWEEN 1 AND 16
