-- Mean, exact median and sample standard deviation of six measures.
WITH v AS (
  SELECT 'retweet_count' AS measure, retweet_count::DOUBLE AS x FROM raw_posts
  UNION ALL SELECT 'favorite_count', favorite_count::DOUBLE FROM raw_posts
  UNION ALL SELECT 'text_length', CASE WHEN len(display_text_range) > 0 THEN display_text_range[len(display_text_range)] END::DOUBLE FROM raw_posts
  UNION ALL SELECT 'followers_count', "user".followers_count::DOUBLE FROM raw_posts
  UNION ALL SELECT 'friends_count', "user".friends_count::DOUBLE FROM raw_posts
  UNION ALL SELECT 'statuses_count', "user".statuses_count::DOUBLE FROM raw_posts)
SELECT measure, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS stddev
FROM v WHERE x IS NOT NULL GROUP BY measure
