-- Ranked frequency tables of five archive fields.
WITH v AS (
  SELECT unnest([
    {'field': 'truncated', 'value': truncated::VARCHAR},
    {'field': 'contributors', 'value': contributors::VARCHAR},
    {'field': 'favorite_count', 'value': favorite_count::VARCHAR},
    {'field': 'favorited', 'value': favorited::VARCHAR},
    {'field': 'retweeted', 'value': retweeted::VARCHAR}], recursive := true)
  FROM raw_posts),
c AS (SELECT field, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, value, count, row_number() OVER (PARTITION BY field ORDER BY count DESC, value COLLATE "C")::INTEGER AS rank FROM c
