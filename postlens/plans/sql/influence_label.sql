-- 1 when an original post's normalised repost count exceeds 0.0001.
WITH o AS (SELECT id, retweet_count FROM raw_posts WHERE retweeted_status IS NULL),
b AS (SELECT min(retweet_count) AS rlo, max(retweet_count) AS rhi FROM o)
SELECT id, CASE WHEN rhi > rlo AND (retweet_count - rlo) / (rhi - rlo)::DOUBLE > 0.0001 THEN 1 ELSE 0 END::INTEGER AS label
FROM o JOIN b ON true
