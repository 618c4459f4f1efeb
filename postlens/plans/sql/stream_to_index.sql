-- The search table replayed from the topic streams.
WITH r AS (
  SELECT k.topic, s.* FROM status_stream s JOIN (SELECT unnest(['virus', 'vantor', 'pellam']) AS topic) k ON contains(s.text, k.topic))
SELECT topic, status_id AS id, screen_name AS username, text AS content, coalesce(user_location, 'none') AS location,
       strftime(make_timestamp(epoch_ms(created_at) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS date
FROM r
