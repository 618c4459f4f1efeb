-- Substring mention flags per distinct post: 1 or -1.
WITH d AS (SELECT id, min(full_text) AS t FROM raw_posts GROUP BY id)
SELECT id,
       CASE WHEN contains(lower(t), 'vantor') THEN 1 ELSE -1 END AS vantor_mention,
       CASE WHEN contains(lower(t), 'pellam') THEN 1 ELSE -1 END AS pellam_mention
FROM d
