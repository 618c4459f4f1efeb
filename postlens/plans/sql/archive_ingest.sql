-- The six archive fields of every status.
SELECT id, "user".location AS location, "user".verified AS verified, full_text AS content, retweet_count, created_at AS date
FROM raw_posts
