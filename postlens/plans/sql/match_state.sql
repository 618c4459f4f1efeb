-- First gazetteer state named by a token of each distinct location.
WITH st AS (SELECT abrev, name, row_number() OVER (ORDER BY abrev) AS prio FROM us_states),
alias AS (SELECT lower(abrev) AS tok, prio, name FROM st UNION ALL SELECT lower(name) AS tok, prio, name FROM st),
locs AS (SELECT DISTINCT "user".location AS loc FROM raw_posts WHERE "user".location IS NOT NULL),
toks AS (SELECT loc, unnest(string_split(lower(loc), ' ')) AS tok FROM locs),
sm AS (SELECT loc, arg_min(name, prio) AS state FROM toks JOIN alias USING (tok) GROUP BY loc)
SELECT locs.loc AS location, sm.state FROM locs LEFT JOIN sm USING (loc)
