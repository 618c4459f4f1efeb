-- Governor words of subject edges per post and subject, in edge order.
SELECT post_id, dependent AS subject, list(governor ORDER BY pos) AS words
FROM parse_edges WHERE relation = 'nsubj' AND dependent IN ('vantor', 'pellam')
GROUP BY post_id, dependent
