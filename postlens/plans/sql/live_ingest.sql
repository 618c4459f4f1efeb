-- Whole live job: numbered wire records of every routed delivery.
WITH r AS (
  SELECT k.topic, s.* FROM status_stream s JOIN (SELECT unnest(['virus', 'vantor', 'pellam']) AS topic) k ON contains(s.text, k.topic))
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY received_at, status_id) AS seq, status_id,
       user_name AS name, screen_name AS screename, coalesce(user_location, 'none') AS location,
       text AS tweet_content, make_timestamp(epoch_ms(created_at) * 1000) AS tweet_time
FROM r
