-- Influence of each original post: sum of its two normalised counts.
WITH o AS (SELECT id, retweet_count, favorite_count FROM raw_posts WHERE retweeted_status IS NULL),
b AS (SELECT min(retweet_count) AS rlo, max(retweet_count) AS rhi, min(favorite_count) AS flo, max(favorite_count) AS fhi FROM o)
SELECT id, CASE WHEN rhi > rlo THEN (retweet_count - rlo) / (rhi - rlo)::DOUBLE END
         + CASE WHEN fhi > flo THEN (favorite_count - flo) / (fhi - flo)::DOUBLE END AS influence
FROM o JOIN b ON true
