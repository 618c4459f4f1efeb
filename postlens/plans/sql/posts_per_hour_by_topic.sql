-- Distinct routed live statuses per topic and UTC event hour.
SELECT k.topic, date_trunc('hour', s.created_at)::TIMESTAMP AS hour, count(DISTINCT s.status_id) AS statuses
FROM status_stream s JOIN (SELECT unnest(['virus', 'vantor', 'pellam']) AS topic) k ON contains(s.text, k.topic)
GROUP BY k.topic, date_trunc('hour', s.created_at)
