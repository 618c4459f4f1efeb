-- Ten equal-width bins of repost and favourite counts over original posts.
WITH v AS (
  SELECT 'retweet_count' AS measure, retweet_count::DOUBLE AS x FROM raw_posts WHERE retweeted_status IS NULL AND retweet_count IS NOT NULL
  UNION ALL
  SELECT 'favorite_count', favorite_count::DOUBLE FROM raw_posts WHERE retweeted_status IS NULL AND favorite_count IS NOT NULL),
b AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM v GROUP BY measure),
c AS (SELECT v.measure,
             CASE WHEN hi = lo THEN 1 ELSE least(10, 1 + floor(10 * (x - lo) / (hi - lo)))::INTEGER END AS bin,
             count(*) AS n
      FROM v JOIN b USING (measure) GROUP BY 1, 2),
g AS (SELECT measure, lo, hi, unnest(range(1, 11)) AS bin FROM b)
SELECT g.measure, g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS bin_lo, lo + g.bin * ((hi - lo) / 10) AS bin_hi,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
