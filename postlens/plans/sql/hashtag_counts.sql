-- Lower-cased hashtag occurrences in texts and in author bios, every row counted.
WITH tags AS (
  SELECT 'text' AS source, unnest(regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1)) AS tag FROM raw_posts
  UNION ALL
  SELECT 'bio' AS source, unnest(regexp_extract_all("user".description, '#([\p{L}\p{N}_]+)', 1)) AS tag FROM raw_posts)
SELECT source, lower(tag) AS tag, count(*) AS count FROM tags GROUP BY source, lower(tag)
