-- Hashtags of each distinct post, in order, case and repeats kept.
WITH d AS (SELECT id, min(full_text) AS t FROM raw_posts GROUP BY id)
SELECT id, regexp_extract_all(t, '#([\p{L}\p{N}_]+)', 1) AS tags FROM d
