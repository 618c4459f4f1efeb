-- Posts that are not reposts.
SELECT id, "user".id AS user_id, retweet_count, favorite_count, full_text FROM raw_posts WHERE retweeted_status IS NULL
