-- Best stop-word language of each distinct post over every listed language, English first.
WITH d AS (SELECT id, min(full_text) AS t FROM raw_posts GROUP BY id),
tk AS (SELECT id, t, list_distinct(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+')) AS toks FROM d),
sw AS (SELECT language, list(word) AS words FROM stop_words GROUP BY language),
pr AS (SELECT language, words, row_number() OVER (ORDER BY language <> 'english', language) AS pri FROM sw),
s AS (SELECT tk.id, tk.t, pr.language, pr.pri, len(list_filter(coalesce(tk.toks, []), lambda x: list_contains(pr.words, x))) AS score
      FROM tk JOIN pr ON true)
SELECT id, CASE WHEN max(t) IS NULL THEN NULL ELSE arg_max(language, score * 1000 - pri) END AS language FROM s GROUP BY id
