-- Thirty most frequent content words.
WITH sw AS (SELECT list(word) AS words FROM stop_words WHERE language = 'english'),
w AS (
  SELECT unnest(list_filter(regexp_extract_all(full_text, '[\p{L}\p{N}_]+'),
                            lambda w: NOT list_contains(sw.words, lower(w)) AND lower(w) NOT IN ('i', 'rt', 'https', 'co', 'we', 'the', 'he'))) AS w
  FROM raw_posts JOIN sw ON true),
c AS (SELECT lower(w) AS word, count(*) AS count FROM w GROUP BY lower(w)),
r AS (SELECT row_number() OVER (ORDER BY count DESC, word COLLATE "C")::INTEGER AS rank, word, count FROM c)
SELECT rank, word, count FROM r WHERE rank <= 30
