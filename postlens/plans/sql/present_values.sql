-- Present values of nine sparse fields as text, one row per post and field.
WITH v AS (
  SELECT id, 'in_reply_to_status_id' AS field, in_reply_to_status_id::VARCHAR AS value FROM raw_posts
  UNION ALL SELECT id, 'in_reply_to_user_id', in_reply_to_user_id::VARCHAR FROM raw_posts
  UNION ALL SELECT id, 'geo', geo FROM raw_posts
  UNION ALL SELECT id, 'place', place FROM raw_posts
  UNION ALL SELECT id, 'quoted_status_id', quoted_status_id::VARCHAR FROM raw_posts
  UNION ALL SELECT id, 'possibly_sensitive', possibly_sensitive::VARCHAR FROM raw_posts
  UNION ALL SELECT id, 'retweeted_status', retweeted_status FROM raw_posts
  UNION ALL SELECT id, 'extended_entities', extended_entities FROM raw_posts
  UNION ALL SELECT id, 'withheld_in_countries', array_to_string(withheld_in_countries, ',') FROM raw_posts)
SELECT id, field, value FROM v WHERE value IS NOT NULL
