-- Distinct statuses per event-time minute.
SELECT date_trunc('minute', created_at)::TIMESTAMP AS minute, count(DISTINCT status_id) AS statuses
FROM status_stream GROUP BY 1
