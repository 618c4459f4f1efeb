-- Routed deliveries numbered per topic in arrival order.
WITH r AS (
  SELECT k.topic, s.status_id, s.received_at
  FROM status_stream s JOIN (SELECT unnest(['virus', 'vantor', 'pellam']) AS topic) k ON contains(s.text, k.topic))
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY received_at, status_id) AS seq, status_id, received_at FROM r
