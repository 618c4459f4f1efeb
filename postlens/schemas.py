"""Declared schemas of the post shapes, so that no reader infers types."""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("listed_count", T.LongType()),
        T.StructField("favourites_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("following", T.BooleanType()),
        T.StructField("follow_request_sent", T.BooleanType()),
        T.StructField("notifications", T.BooleanType()),
    ]
)

# A hydrated status of the archive.  Nested objects that no job reads inside
# (entities, place, retweeted_status, ...) stay JSON text.
RAW_POST = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("display_text_range", T.ArrayType(T.LongType())),
        T.StructField("entities", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("in_reply_to_status_id_str", T.StringType()),
        T.StructField("in_reply_to_user_id", T.LongType()),
        T.StructField("in_reply_to_user_id_str", T.StringType()),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField("user", USER),
        T.StructField("geo", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("contributors", T.StringType()),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField("quoted_status_id_str", T.StringType()),
        T.StructField("quoted_status_permalink", T.StringType()),
        T.StructField("quoted_status", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("favorited", T.BooleanType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("possibly_sensitive", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweeted_status", T.StringType()),
        T.StructField("extended_entities", T.StringType()),
        T.StructField("withheld_in_countries", T.ArrayType(T.StringType())),
    ]
)

# The six flattened fields of a stored archive post.
ARCHIVE_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("content", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("date", T.StringType()),
    ]
)

# A live status as the keyword listener receives it.
STATUS = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

# A document exported from the live search index.
INDEX_DOC = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

# The four fields of a live post document, plus the undecodable text.
LIVE_POST_FIELDS = ["username", "content", "location", "date"]
LIVE_POST = T.StructType(
    [T.StructField(name, T.StringType()) for name in LIVE_POST_FIELDS]
    + [T.StructField("corrupt_record", T.StringType())]
)

# Decoded live posts as the topic/day archive stores them.
ARCHIVED_DOC = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("username", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("corrupt_record", T.StringType()),
    ]
)
