-- Ordered pairs of different hashtags in one text, ranked within the first tag.
WITH p AS (SELECT row_number() OVER () AS n, regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1) AS tags FROM raw_posts),
t AS (SELECT DISTINCT n, lower(unnest(tags)) AS tag FROM p),
c AS (SELECT a.tag, b.tag AS other, count(*) AS posts FROM t a JOIN t b ON a.n = b.n AND a.tag <> b.tag GROUP BY ALL)
SELECT tag, other, posts, CAST(row_number() OVER (PARTITION BY tag ORDER BY posts DESC, other) AS INTEGER) AS rank FROM c
