-- Repost and favourite counts of originals scaled to their 0-1 range.
WITH o AS (SELECT id, retweet_count, favorite_count FROM raw_posts WHERE retweeted_status IS NULL),
b AS (SELECT min(retweet_count) AS rlo, max(retweet_count) AS rhi, min(favorite_count) AS flo, max(favorite_count) AS fhi FROM o)
SELECT id, retweet_count, favorite_count,
       CASE WHEN rhi > rlo THEN (retweet_count - rlo) / (rhi - rlo)::DOUBLE END AS retweets_norm,
       CASE WHEN fhi > flo THEN (favorite_count - flo) / (fhi - flo)::DOUBLE END AS favorite_norm
FROM o JOIN b ON true
