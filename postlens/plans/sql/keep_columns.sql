-- The thirteen archive columns used by the exploration.
SELECT created_at, id_str, full_text, display_text_range, entities, source, "user", is_quote_status, retweet_count,
       favorite_count, possibly_sensitive, lang, retweeted_status
FROM raw_posts
