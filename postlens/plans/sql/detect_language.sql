-- Best stop-word language of each distinct post among four, ties to the earlier one.
WITH d AS (SELECT id, min(full_text) AS t FROM raw_posts GROUP BY id),
tk AS (SELECT id, t, list_distinct(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+')) AS toks FROM d),
sw AS (SELECT language, list(word) AS words,
              CASE language WHEN 'english' THEN 0 WHEN 'spanish' THEN 1 WHEN 'italian' THEN 2 ELSE 3 END AS pri
       FROM stop_words WHERE language IN ('english', 'spanish', 'italian', 'french') GROUP BY language),
s AS (SELECT tk.id, tk.t, sw.language, sw.pri, len(list_filter(coalesce(tk.toks, []), lambda x: list_contains(sw.words, x))) AS score
      FROM tk JOIN sw ON true)
SELECT id, CASE WHEN max(t) IS NULL THEN NULL ELSE arg_max(language, score * 10 - pri) END AS language FROM s GROUP BY id
