-- Located archive posts with date parts, language, state and subject sentiment.
WITH a AS (
  SELECT id, "user".location AS location, "user".verified AS verified, full_text AS content, retweet_count,
         created_at AS date FROM raw_posts),
locs AS (SELECT DISTINCT location AS loc FROM a WHERE location IS NOT NULL),
st AS (SELECT abrev, name, row_number() OVER (ORDER BY abrev) AS prio FROM us_states),
alias AS (SELECT lower(abrev) AS tok, prio, name FROM st UNION ALL SELECT lower(name) AS tok, prio, name FROM st),
cities AS (SELECT lower(city) AS tok, state_name FROM us_cities WHERE population > 50000),
toks AS (SELECT loc, unnest(string_split(lower(loc), ' ')) AS tok FROM locs),
sm AS (SELECT loc, arg_min(name, prio) AS state FROM toks JOIN alias USING (tok) GROUP BY loc),
cm AS (SELECT loc, count(*) AS n, list(state_name) AS cs FROM toks JOIN cities USING (tok) GROUP BY loc),
res AS (
  SELECT locs.loc,
         CASE WHEN sm.state IS NOT NULL THEN
                CASE WHEN cm.n IS NULL OR list_contains(cm.cs, sm.state) THEN sm.state END
              WHEN cm.n >= 2 THEN 'Washington' END AS parsed_location
  FROM locs LEFT JOIN sm USING (loc) LEFT JOIN cm USING (loc)),
sw AS (SELECT language, list(word) AS words,
              CASE language WHEN 'english' THEN 0 WHEN 'spanish' THEN 1 WHEN 'italian' THEN 2 ELSE 3 END AS pri
       FROM stop_words WHERE language IN ('english', 'spanish', 'italian', 'french') GROUP BY language),
texts AS (SELECT DISTINCT content FROM a WHERE content IS NOT NULL),
lang AS (
  SELECT content, arg_max(language, score * 10 - pri) AS language FROM (
    SELECT texts.content, sw.language, sw.pri,
           len(list_filter(list_distinct(regexp_extract_all(lower(texts.content), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+')),
                           lambda x: list_contains(sw.words, x))) AS score
    FROM texts JOIN sw ON true) GROUP BY content),
sc AS (
  SELECT post_id,
         sum(CASE WHEN dependent = 'vantor' THEN coalesce(l.valence, 0) END) AS v,
         sum(CASE WHEN dependent = 'pellam' THEN coalesce(l.valence, 0) END) AS p
  FROM parse_edges e LEFT JOIN lexicon l ON l.word = e.governor
  WHERE relation = 'nsubj' AND dependent IN ('vantor', 'pellam')
  GROUP BY post_id),
parts AS (
  SELECT a.*, string_split(date, ' ') AS s FROM a),
dated AS (
  SELECT parts.*,
         CASE WHEN len(s) >= 2 THEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], s[2]) END AS mo
  FROM parts),
enriched AS (
  SELECT d.id, d.location, d.verified, d.content, d.retweet_count, d.date,
         CASE WHEN len(d.s) >= 3 AND d.mo > 0 THEN d.s[3] END AS day,
         CASE WHEN len(d.s) >= 3 AND d.mo > 0 THEN d.mo::VARCHAR END AS month,
         lang.language, res.parsed_location,
         coalesce(round(sc.v / sqrt(sc.v * sc.v + 15), 4), 0.0) AS vantor_sentiment,
         coalesce(round(sc.p / sqrt(sc.p * sc.p + 15), 4), 0.0) AS pellam_sentiment
  FROM dated d JOIN res ON res.loc = d.location
  LEFT JOIN lang ON lang.content = d.content
  LEFT JOIN sc ON sc.post_id = d.id
  WHERE res.parsed_location IS NOT NULL)
SELECT * FROM enriched
