-- Earliest and latest parseable post time.
WITH t AS (
  SELECT CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')::TIMESTAMP END AS ts FROM raw_posts)
SELECT min(ts) AS first_post, max(ts) AS last_post FROM t
