-- Archive rows that do (1) and don't (-1) mention each subject.
SELECT subject, CAST(CASE WHEN contains(lower(full_text), subject) THEN 1 ELSE -1 END AS INTEGER) AS mention, count(*) AS count
FROM raw_posts, (SELECT unnest(['vantor', 'pellam']) AS subject)
GROUP BY ALL
