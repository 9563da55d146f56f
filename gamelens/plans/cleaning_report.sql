-- What cleaning did to the review table (DuckDB).
WITH c AS (SELECT review, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(review, '\bdon''t\b', 'do not', 'g'), '\bdoesn''t\b', 'does not', 'g'), '\bit''s\b', 'it is', 'g'), '\bcan''t\b', 'can not', 'g'), '\bwon''t\b', 'will not', 'g'), '\bdidn''t\b', 'did not', 'g'), '\bhaven''t\b', 'have not', 'g'), '\bhasn''t\b', 'has not', 'g'), '\bI''m\b', 'I am', 'g'), '\byou''re\b', 'you are', 'g'), '\bwe''re\b', 'we are', 'g') AS expanded, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(review, '\bdon''t\b', 'do not', 'g'), '\bdoesn''t\b', 'does not', 'g'), '\bit''s\b', 'it is', 'g'), '\bcan''t\b', 'can not', 'g'), '\bwon''t\b', 'will not', 'g'), '\bdidn''t\b', 'did not', 'g'), '\bhaven''t\b', 'have not', 'g'), '\bhasn''t\b', 'has not', 'g'), '\bI''m\b', 'I am', 'g'), '\byou''re\b', 'you are', 'g'), '\bwe''re\b', 'we are', 'g'), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS cleaned FROM game_reviews)
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE review IS NULL) AS BIGINT) AS null_dropped,
       CAST(count(*) FILTER (WHERE expanded <> review) AS BIGINT) AS expanded,
       CAST(count(*) FILTER (WHERE cleaned = '') AS BIGINT) AS emptied,
       CAST(count(*) FILTER (WHERE cleaned <> '' AND regexp_full_match(cleaned, '[ \t\n\x0B\f\r]+')) AS BIGINT) AS blank,
       CAST(count(*) - count(*) FILTER (WHERE review IS NULL) AS BIGINT) AS rows_out
FROM c
