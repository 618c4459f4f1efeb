-- Per-state live sentiment over first deliveries, from stand-in subject words.
WITH d AS (
  SELECT status_id, text, user_location AS loc0,
         row_number() OVER (PARTITION BY status_id ORDER BY received_at, text, user_location) AS r
  FROM status_stream),
f AS (SELECT status_id, text, loc0 FROM d WHERE r = 1 AND text IS NOT NULL),
locs AS (SELECT DISTINCT loc0 AS loc FROM f WHERE loc0 IS NOT NULL),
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
located AS (SELECT f.status_id, f.text, res.parsed_location FROM f JOIN res ON res.loc = f.loc0 WHERE res.parsed_location IS NOT NULL),
tk AS (SELECT status_id, regexp_extract_all(lower(text), '[\p{L}\p{N}''_]+') AS toks FROM located),
subj AS (SELECT unnest(['vantor', 'pellam']) AS subject),
nxt AS (
  SELECT tk.status_id, subj.subject,
         list_filter(list_transform(tk.toks, lambda t, i: CASE WHEN t = subj.subject THEN
             list_filter(list_slice(tk.toks, i + 1, len(tk.toks)),
                         lambda u: u NOT IN ('is', 'are', 'was', 'were', 'a', 'an', 'the', 'not', 'very', 'so'))[1] END),
                     lambda w: w IS NOT NULL) AS words
  FROM tk JOIN subj ON true),
w AS (SELECT status_id, subject, unnest(words) AS word FROM nxt),
v AS (SELECT w.status_id, w.subject, sum(coalesce(l.valence, 0)) AS val FROM w LEFT JOIN lexicon l ON l.word = w.word
      GROUP BY w.status_id, w.subject),
s AS (
  SELECT located.status_id, located.parsed_location,
         coalesce(round(vv.val / sqrt(vv.val * vv.val + 15), 4), 0.0) AS vantor_sentiment,
         coalesce(round(pv.val / sqrt(pv.val * pv.val + 15), 4), 0.0) AS pellam_sentiment
  FROM located
  LEFT JOIN v vv ON vv.status_id = located.status_id AND vv.subject = 'vantor'
  LEFT JOIN v pv ON pv.status_id = located.status_id AND pv.subject = 'pellam')
SELECT parsed_location, count(*) AS statuses, round(avg(vantor_sentiment), 10) AS vantor_sentiment,
       round(avg(pellam_sentiment), 10) AS pellam_sentiment
FROM s GROUP BY parsed_location
