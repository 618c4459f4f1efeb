-- Display text of the first anchor of the client field.
SELECT id, source,
       CASE WHEN regexp_matches(source, '(?is)<a\b[^>]*>(.*?)</a>') THEN
         replace(replace(replace(replace(replace(
           regexp_replace(regexp_extract(source, '(?is)<a\b[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') END AS client
FROM raw_posts
