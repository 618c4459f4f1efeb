-- Gazetteer cities equal to a token of each distinct location.
WITH locs AS (SELECT DISTINCT "user".location AS loc FROM raw_posts WHERE "user".location IS NOT NULL),
toks AS (SELECT loc, unnest(string_split(lower(loc), ' ')) AS tok, unnest(range(len(string_split(loc, ' ')))) AS token_pos FROM locs)
SELECT toks.loc AS location, token_pos::INTEGER AS token_pos, c.city, c.state_name
FROM toks JOIN us_cities c ON lower(c.city) = toks.tok WHERE c.population > 50000
