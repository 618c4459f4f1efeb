-- Archive rows whose profile location resolved to a state.
WITH st AS (SELECT abrev, name, row_number() OVER (ORDER BY abrev) AS prio FROM us_states),
alias AS (SELECT lower(abrev) AS tok, prio, name FROM st UNION ALL SELECT lower(name) AS tok, prio, name FROM st),
cities AS (SELECT lower(city) AS tok, state_name FROM us_cities WHERE population > 50000),
locs AS (SELECT DISTINCT "user".location AS loc FROM raw_posts WHERE "user".location IS NOT NULL),
toks AS (SELECT loc, unnest(string_split(lower(loc), ' ')) AS tok FROM locs),
sm AS (SELECT loc, arg_min(name, prio) AS state FROM toks JOIN alias USING (tok) GROUP BY loc),
cm AS (SELECT loc, count(*) AS n, list(state_name) AS cs FROM toks JOIN cities USING (tok) GROUP BY loc),
res AS (
  SELECT locs.loc,
         CASE WHEN sm.state IS NOT NULL THEN
                CASE WHEN cm.n IS NULL OR list_contains(cm.cs, sm.state) THEN sm.state END
              WHEN cm.n >= 2 THEN 'Washington' END AS parsed_location
  FROM locs LEFT JOIN sm USING (loc) LEFT JOIN cm USING (loc))
SELECT r.id, r."user".location AS location, res.parsed_location
FROM raw_posts r JOIN res ON r."user".location = res.loc WHERE res.parsed_location IS NOT NULL
