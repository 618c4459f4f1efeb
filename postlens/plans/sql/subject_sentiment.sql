-- Score per subject for every distinct post; 0.0 without words.
WITH sc AS (
  SELECT post_id,
         sum(CASE WHEN dependent = 'vantor' THEN coalesce(l.valence, 0) END) AS v,
         sum(CASE WHEN dependent = 'pellam' THEN coalesce(l.valence, 0) END) AS p
  FROM parse_edges e LEFT JOIN lexicon l ON l.word = e.governor
  WHERE relation = 'nsubj' AND dependent IN ('vantor', 'pellam')
  GROUP BY post_id)
SELECT d.id, coalesce(round(v / sqrt(v * v + 15), 4), 0.0) AS vantor_sentiment,
       coalesce(round(p / sqrt(p * p + 15), 4), 0.0) AS pellam_sentiment
FROM (SELECT DISTINCT id FROM raw_posts) d LEFT JOIN sc ON sc.post_id = d.id
