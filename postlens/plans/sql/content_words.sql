-- Content words of each distinct post: word tokens minus English stop words and seven extras.
WITH d AS (SELECT id, min(full_text) AS t FROM raw_posts GROUP BY id),
sw AS (SELECT list(word) AS words FROM stop_words WHERE language = 'english')
SELECT id, list_filter(regexp_extract_all(t, '[\p{L}\p{N}_]+'),
                       lambda w: NOT list_contains(sw.words, lower(w)) AND lower(w) NOT IN ('i', 'rt', 'https', 'co', 'we', 'the', 'he')) AS words
FROM d JOIN sw ON true
