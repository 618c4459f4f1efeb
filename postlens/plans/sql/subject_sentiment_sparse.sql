-- Scores of the subjects each post has words for.
SELECT post_id, dependent AS subject,
       round(sum(coalesce(l.valence, 0)) / sqrt(sum(coalesce(l.valence, 0)) * sum(coalesce(l.valence, 0)) + 15), 4) AS score
FROM parse_edges e LEFT JOIN lexicon l ON l.word = e.governor
WHERE relation = 'nsubj' AND dependent IN ('vantor', 'pellam')
GROUP BY post_id, dependent
