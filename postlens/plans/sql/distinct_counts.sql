-- Exact distinct posts, authors and raw client strings.
SELECT count(DISTINCT id) AS posts, count(DISTINCT "user".id) AS users, count(DISTINCT source) AS clients FROM raw_posts
