-- Twenty most frequent hashtags per source.
WITH tags AS (
  SELECT 'text' AS source, unnest(regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1)) AS tag FROM raw_posts
  UNION ALL
  SELECT 'bio' AS source, unnest(regexp_extract_all("user".description, '#([\p{L}\p{N}_]+)', 1)) AS tag FROM raw_posts),
c AS (SELECT source, lower(tag) AS tag, count(*) AS count FROM tags GROUP BY source, lower(tag)),
r AS (SELECT source, tag, count, row_number() OVER (PARTITION BY source ORDER BY count DESC, tag COLLATE "C" ASC) AS rank FROM c)
SELECT source, rank::INTEGER AS rank, tag, count FROM r WHERE rank <= 20
