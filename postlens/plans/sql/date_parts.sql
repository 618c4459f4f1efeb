-- Day and month strings from archive time text split on single spaces.
WITH p AS (
  SELECT id, created_at, string_split(created_at, ' ') AS s FROM raw_posts),
m AS (
  SELECT id, created_at,
         CASE WHEN len(s) >= 3 THEN s[3] END AS d,
         CASE WHEN len(s) >= 2 THEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], s[2]) END AS mo
  FROM p)
SELECT id, created_at,
       CASE WHEN d IS NOT NULL AND mo IS NOT NULL AND mo > 0 THEN d END AS day,
       CASE WHEN d IS NOT NULL AND mo IS NOT NULL AND mo > 0 THEN mo::VARCHAR END AS month
FROM m
