-- Distinct stop words of four languages found in each distinct post.
WITH d AS (SELECT id, min(full_text) AS t FROM raw_posts GROUP BY id),
tk AS (SELECT id, list_distinct(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+')) AS toks FROM d),
sw AS (SELECT language, list(word) AS words FROM stop_words WHERE language IN ('english', 'spanish', 'italian', 'french') GROUP BY language)
SELECT tk.id, sw.language, len(list_filter(coalesce(tk.toks, []), lambda x: list_contains(sw.words, x)))::INTEGER AS score
FROM tk JOIN sw ON true
