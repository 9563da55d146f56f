-- The ten words that set each game's negative reviews apart from those of other games (DuckDB).
WITH complaints AS (
  SELECT game_name, list_distinct(list_filter(regexp_extract_all(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(review, '\bdon''t\b', 'do not', 'g'), '\bdoesn''t\b', 'does not', 'g'), '\bit''s\b', 'it is', 'g'), '\bcan''t\b', 'can not', 'g'), '\bwon''t\b', 'will not', 'g'), '\bdidn''t\b', 'did not', 'g'), '\bhaven''t\b', 'have not', 'g'), '\bhasn''t\b', 'has not', 'g'), '\bI''m\b', 'I am', 'g'), '\byou''re\b', 'you are', 'g'), '\bwe''re\b', 'we are', 'g'), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[a-z0-9_]+'), lambda t: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t))) AS words
  FROM game_reviews WHERE recommendation = 'Not Recommended' AND review IS NOT NULL),
held AS (SELECT game_name, word, count(*) AS reviews FROM (SELECT game_name, unnest(words) AS word FROM complaints) GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS games FROM held GROUP BY 1),
scored AS (SELECT game_name, word, reviews, round(reviews * ln((SELECT count(DISTINCT game_name) FROM complaints)::DOUBLE / games), 6) AS score
           FROM held JOIN spread USING (word))
SELECT game_name, CAST(row_number() OVER (PARTITION BY game_name ORDER BY score DESC, reviews DESC, word) AS INT) AS rank, word, reviews, score
FROM scored QUALIFY rank <= 10
