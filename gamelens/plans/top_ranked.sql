-- Top 16 of the Action / Sales chart (DuckDB).
SELECT game_name, genre, rank_type, rank FROM game_rankings
WHERE genre = 'Action' AND rank_type = 'Sales' AND rank BETWEEN 1 AND 16
