-- One row per delivery and keyword contained in its text (case-sensitive).
SELECT k.topic, s.status_id, s.received_at, s.created_at, s.text, s.screen_name, s.user_name, s.user_location
FROM status_stream s JOIN (SELECT unnest(['virus', 'vantor', 'pellam']) AS topic) k ON contains(s.text, k.topic)
