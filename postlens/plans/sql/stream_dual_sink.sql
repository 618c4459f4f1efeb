-- Records per topic in the document landing and in the topic stream.
SELECT k.topic, count(*) AS landing_rows, count(*) AS stream_rows
FROM status_stream s JOIN (SELECT unnest(['virus', 'vantor', 'pellam']) AS topic) k ON contains(s.text, k.topic)
GROUP BY k.topic
