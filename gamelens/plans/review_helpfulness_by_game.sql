-- Percentiles of votes and hours over the latest version of each review (DuckDB).
WITH latest AS (SELECT review_id, arg_max(game_name, scraped_at) AS game_name, arg_max({'v': helpful}, scraped_at).v AS helpful,
                       arg_max({'v': hours_played}, scraped_at).v AS hours FROM game_reviews GROUP BY 1),
clean AS (SELECT game_name, CAST(helpful AS DOUBLE) AS helpful, CASE WHEN NOT isnan(hours) THEN hours END AS hours FROM latest)
SELECT game_name, count(*) AS reviews, quantile_cont(helpful, 0.5) AS helpful_median, quantile_cont(helpful, 0.9) AS helpful_p90,
       quantile_cont(hours, 0.5) AS hours_median, quantile_cont(hours, 0.9) AS hours_p90
FROM clean GROUP BY 1
