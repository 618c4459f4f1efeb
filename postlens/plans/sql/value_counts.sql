-- Ranked frequency tables of five categorical fields.
WITH v AS (
  SELECT 'client' AS field,
         CASE WHEN regexp_matches(source, '(?is)<a\b[^>]*>(.*?)</a>') THEN
           replace(replace(replace(replace(replace(
             regexp_replace(regexp_extract(source, '(?is)<a\b[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') END AS value FROM raw_posts
  UNION ALL SELECT 'lang', lang FROM raw_posts
  UNION ALL SELECT 'user_verified', "user".verified::VARCHAR FROM raw_posts
  UNION ALL SELECT 'possibly_sensitive', possibly_sensitive::VARCHAR FROM raw_posts
  UNION ALL SELECT 'is_quote_status', is_quote_status::VARCHAR FROM raw_posts),
c AS (SELECT field, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, value, count, row_number() OVER (PARTITION BY field ORDER BY count DESC, value COLLATE "C")::INTEGER AS rank FROM c
