-- Ten author attributes under flat names.
SELECT id, "user".id_str AS user_id, "user".followers_count AS followers_count, "user".friends_count AS friends_count,
       "user".location AS user_location, "user".created_at AS acct_created, "user".statuses_count AS statuses_count,
       "user".following AS following, "user".follow_request_sent AS following_request,
       "user".notifications AS notifications, "user".description AS user_descriptions
FROM raw_posts
