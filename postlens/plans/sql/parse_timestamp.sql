-- Archive post time text parsed to a UTC timestamp; other text gives NULL.
SELECT id, created_at,
       CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
            THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')::TIMESTAMP END AS datetime
FROM raw_posts
