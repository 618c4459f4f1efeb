-- Null and non-null counts of every top-level archive column.
  SELECT 'created_at' AS feature, 'string' AS data_type, count(*) - count("created_at") AS nulls, count("created_at") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'id' AS feature, 'bigint' AS data_type, count(*) - count("id") AS nulls, count("id") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'id_str' AS feature, 'string' AS data_type, count(*) - count("id_str") AS nulls, count("id_str") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'full_text' AS feature, 'string' AS data_type, count(*) - count("full_text") AS nulls, count("full_text") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'truncated' AS feature, 'boolean' AS data_type, count(*) - count("truncated") AS nulls, count("truncated") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'display_text_range' AS feature, 'array<bigint>' AS data_type, count(*) - count("display_text_range") AS nulls, count("display_text_range") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'entities' AS feature, 'string' AS data_type, count(*) - count("entities") AS nulls, count("entities") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'source' AS feature, 'string' AS data_type, count(*) - count("source") AS nulls, count("source") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'in_reply_to_status_id' AS feature, 'bigint' AS data_type, count(*) - count("in_reply_to_status_id") AS nulls, count("in_reply_to_status_id") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'in_reply_to_status_id_str' AS feature, 'string' AS data_type, count(*) - count("in_reply_to_status_id_str") AS nulls, count("in_reply_to_status_id_str") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'in_reply_to_user_id' AS feature, 'bigint' AS data_type, count(*) - count("in_reply_to_user_id") AS nulls, count("in_reply_to_user_id") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'in_reply_to_user_id_str' AS feature, 'string' AS data_type, count(*) - count("in_reply_to_user_id_str") AS nulls, count("in_reply_to_user_id_str") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'in_reply_to_screen_name' AS feature, 'string' AS data_type, count(*) - count("in_reply_to_screen_name") AS nulls, count("in_reply_to_screen_name") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'user' AS feature, 'struct<id:bigint,id_str:string,name:string,screen_name:string,location:string,description:string,followers_count:bigint,friends_count:bigint,listed_count:bigint,favourites_count:bigint,statuses_count:bigint,created_at:string,verified:boolean,lang:string,following:boolean,follow_request_sent:boolean,notifications:boolean>' AS data_type, count(*) - count("user") AS nulls, count("user") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'geo' AS feature, 'string' AS data_type, count(*) - count("geo") AS nulls, count("geo") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'coordinates' AS feature, 'string' AS data_type, count(*) - count("coordinates") AS nulls, count("coordinates") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'place' AS feature, 'string' AS data_type, count(*) - count("place") AS nulls, count("place") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'contributors' AS feature, 'string' AS data_type, count(*) - count("contributors") AS nulls, count("contributors") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'is_quote_status' AS feature, 'boolean' AS data_type, count(*) - count("is_quote_status") AS nulls, count("is_quote_status") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'quoted_status_id' AS feature, 'bigint' AS data_type, count(*) - count("quoted_status_id") AS nulls, count("quoted_status_id") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'quoted_status_id_str' AS feature, 'string' AS data_type, count(*) - count("quoted_status_id_str") AS nulls, count("quoted_status_id_str") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'quoted_status_permalink' AS feature, 'string' AS data_type, count(*) - count("quoted_status_permalink") AS nulls, count("quoted_status_permalink") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'quoted_status' AS feature, 'string' AS data_type, count(*) - count("quoted_status") AS nulls, count("quoted_status") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'retweet_count' AS feature, 'bigint' AS data_type, count(*) - count("retweet_count") AS nulls, count("retweet_count") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'favorite_count' AS feature, 'bigint' AS data_type, count(*) - count("favorite_count") AS nulls, count("favorite_count") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'favorited' AS feature, 'boolean' AS data_type, count(*) - count("favorited") AS nulls, count("favorited") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'retweeted' AS feature, 'boolean' AS data_type, count(*) - count("retweeted") AS nulls, count("retweeted") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'possibly_sensitive' AS feature, 'boolean' AS data_type, count(*) - count("possibly_sensitive") AS nulls, count("possibly_sensitive") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'lang' AS feature, 'string' AS data_type, count(*) - count("lang") AS nulls, count("lang") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'retweeted_status' AS feature, 'string' AS data_type, count(*) - count("retweeted_status") AS nulls, count("retweeted_status") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'extended_entities' AS feature, 'string' AS data_type, count(*) - count("extended_entities") AS nulls, count("extended_entities") AS non_nulls FROM raw_posts
UNION ALL
  SELECT 'withheld_in_countries' AS feature, 'array<string>' AS data_type, count(*) - count("withheld_in_countries") AS nulls, count("withheld_in_countries") AS non_nulls FROM raw_posts
