-- Posts and originals per UTC hour, empty hours included.
WITH t AS (
  SELECT CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')::TIMESTAMP END AS ts,
         retweeted_status IS NULL AS original
  FROM raw_posts),
c AS (SELECT date_trunc('hour', ts) AS b, count(*) AS posts, count(*) FILTER (WHERE original) AS originals
      FROM t WHERE ts IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(b) FROM c), (SELECT max(b) FROM c), INTERVAL 1 HOUR)) AS hour)
SELECT g.hour, coalesce(c.posts, 0) AS posts, coalesce(c.originals, 0) AS originals FROM g LEFT JOIN c ON c.b = g.hour
