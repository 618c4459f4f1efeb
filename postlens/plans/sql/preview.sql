-- The first five archive rows in (id, reposts, favourites) order.
WITH r AS (
  SELECT row_number() OVER (ORDER BY id, retweet_count, favorite_count, created_at COLLATE "C", full_text COLLATE "C") AS position, id, created_at, full_text, retweet_count, favorite_count
  FROM raw_posts)
SELECT * FROM r WHERE position BETWEEN 1 AND 5
