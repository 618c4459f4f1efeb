"""Exploration jobs over the status archive: fields, profiles, counts and activity."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.dates import parse_archive_time
from postlens.operators import ordering, profile
from postlens.operators.language import StopLists
from postlens.operators.lookup import BROADCAST_LIMIT, fits
from postlens.sources.tables import one_per_id, read_table, store_intermediate

SUBJECTS = ["vantor", "pellam"]
# Tokens dropped from content words besides the English stop list.
EXTRA_STOP_WORDS = ["i", "rt", "https", "co", "we", "the", "he"]
# The thirteen archive columns the exploration works with, in archive order.
KEPT_COLUMNS = [
    "created_at", "id_str", "full_text", "display_text_range", "entities", "source", "user",
    "is_quote_status", "retweet_count", "favorite_count", "possibly_sensitive", "lang", "retweeted_status",
]
SPARSE_FIELDS = [
    "in_reply_to_status_id", "in_reply_to_user_id", "geo", "place", "quoted_status_id",
    "possibly_sensitive", "retweeted_status", "extended_entities", "withheld_in_countries",
]


def text_length_column():
    """The last element of the displayed text range (not end minus start)."""
    return F.try_element_at(F.col("display_text_range"), F.lit(-1))


def summary_measures() -> dict:
    """Engagement, length and author-size measures of the summaries."""
    return {
        "retweet_count": F.col("retweet_count"),
        "favorite_count": F.col("favorite_count"),
        "text_length": text_length_column(),
        "followers_count": F.col("user.followers_count"),
        "friends_count": F.col("user.friends_count"),
        "statuses_count": F.col("user.statuses_count"),
    }


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive narrowed to the columns the exploration uses (a pruned scan)."""
    return _raw(spark, tables_dir).select(*KEPT_COLUMNS)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("id", "created_at", parse_archive_time("created_at").alias("datetime"))


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("id", text_length_column().alias("text_length"))


def client_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("id", "source", tx.client_name("source").alias("client"))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_id(_raw(spark, tables_dir).select("id", tx.hashtags("full_text").alias("tags")))


def user_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = "user."
    return _raw(spark, tables_dir).select(
        "id",
        F.col(u + "id_str").alias("user_id"),
        F.col(u + "followers_count").alias("followers_count"),
        F.col(u + "friends_count").alias("friends_count"),
        F.col(u + "location").alias("user_location"),
        F.col(u + "created_at").alias("acct_created"),
        F.col(u + "statuses_count").alias("statuses_count"),
        F.col(u + "following").alias("following"),
        F.col(u + "follow_request_sent").alias("following_request"),
        F.col(u + "notifications").alias("notifications"),
        F.col(u + "description").alias("user_descriptions"),
    )


def _as_text(df: DataFrame, c: str):
    dt = df.schema[c].dataType.simpleString()
    if dt.startswith("array"):
        return F.array_join(F.col(c), ",")
    return F.col(c).cast("string")


def present_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    entries = F.array(*[F.struct(F.lit(c).alias("field"), _as_text(raw, c).alias("value")) for c in SPARSE_FIELDS])
    return raw.select("id", F.inline(entries)).where(F.col("value").isNotNull())


# Sort order of archive rows; the trailing keys only make ties deterministic.
POST_ORDER = ["id", "retweet_count", "favorite_count", "created_at", "full_text"]
POST_COLUMNS = ["id", "created_at", "full_text", "retweet_count", "favorite_count"]


def preview(spark: SparkSession, tables_dir: str, offset: int = 0, k: int = 5) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of the archive in (id, reposts, favourites) order.

    The sort is a top-(offset+k) merge; only those rows are numbered.
    """
    head = _raw(spark, tables_dir).select(*POST_COLUMNS).orderBy(*POST_ORDER).limit(offset + k)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*POST_ORDER)).cast("bigint"))
    return numbered.where(F.col("position") > offset).select("position", *POST_COLUMNS)


def original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).where(F.col("retweeted_status").isNull()).select(
        "id", F.col("user.id").alias("user_id"), "retweet_count", "favorite_count", "full_text")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(_raw(spark, tables_dir))


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = parse_archive_time("created_at")
    return _raw(spark, tables_dir).agg(F.min(t).alias("first_post"), F.max(t).alias("last_post"))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).agg(
        F.count_distinct("id").alias("posts"),
        F.count_distinct("user.id").alias("users"),
        F.count_distinct("source").alias("clients"),
    )


def approx_distinct_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates: fixed memory per task, mergeable, no shuffle of values."""
    return _raw(spark, tables_dir).agg(
        F.approx_count_distinct("id", rsd).alias("posts"),
        F.approx_count_distinct("user.id", rsd).alias("users"),
        F.approx_count_distinct("source", rsd).alias("clients"),
    )


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    fields = {
        "client": tx.client_name("source"),
        "lang": F.col("lang"),
        "user_verified": F.col("user.verified"),
        "possibly_sensitive": F.col("possibly_sensitive"),
        "is_quote_status": F.col("is_quote_status"),
    }
    return profile.value_counts(profile.long_values(raw, fields)).select("field", "value", "count", "rank")


#: Fields whose frequencies are of interest one by one.
COUNTED_FIELDS = ["truncated", "contributors", "favorite_count", "favorited", "retweeted"]


def field_frequencies(spark: SparkSession, tables_dir: str, fields: list[str] = COUNTED_FIELDS) -> DataFrame:
    """How often each value of the named archive fields occurs, most frequent first.

    ``fields`` names text, integer or boolean columns, or fields of the author as
    ``user.<name>``; an unknown name is an error.  Values are compared exactly, and
    missing ones aren't counted.
    """
    values = profile.long_values(_raw(spark, tables_dir), {name: F.col(name) for name in fields})
    return profile.value_counts(values).select("field", "value", "count", "rank")


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    entries = F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value"))
                        for k, v in summary_measures().items()])
    return raw.select(F.inline(entries))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.summary(_measures(spark, tables_dir))


def approx_numeric_summary(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: rank error at most n/accuracy."""
    vals = _measures(spark, tables_dir).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = vals.groupBy("measure").agg(F.count("value").alias("n"), q.alias("_q"))
    return agg.select("measure", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"))


def _tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    entries = F.array(
        F.struct(F.lit("text").alias("source"), tx.hashtags("full_text").alias("tags")),
        F.struct(F.lit("bio").alias("source"), tx.hashtags("user.description").alias("tags")),
    )
    return raw.select(F.inline(entries)).select("source", F.explode("tags").alias("tag")).select(
        "source", F.lower("tag").alias("tag"))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tags(spark, tables_dir).groupBy("source", "tag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of different hashtags used in one post, each tag's companions ranked by the number of posts."""
    tags = F.array_distinct(F.transform(tx.hashtags("full_text"), F.lower))
    pairs = (_raw(spark, tables_dir).select(tags.alias("tags")).where(F.size("tags") > 1)
             .select("tags", F.explode("tags").alias("tag")).select("tag", F.explode("tags").alias("other")).where("tag != other"))
    counts = pairs.groupBy("tag", "other").agg(F.count(F.lit(1)).alias("posts"))
    return ordering.number_within(counts, "tag", [F.desc("posts"), F.asc("other")], "rank").withColumn("rank", F.col("rank").cast("int"))


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    counts = hashtag_counts(spark, tables_dir)
    tops = [profile.top_k(counts.where(F.col("source") == s), "tag", k) for s in ("text", "bio")]
    return profile.union_all(tops).select("source", F.col("rank").cast("int"), "tag", "count")


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top text hashtags from a mergeable sketch of bounded size.

    Estimates are never below the exact count and exceed it by far less than
    0.5 % of all text hashtag occurrences.
    """
    tags = _tags(spark, tables_dir).where(F.col("source") == "text")
    return profile.heavy_hitters(tags, "tag", k)


def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select(parse_archive_time("created_at").alias("t"),
                                          F.col("retweeted_status").isNull().alias("original"))


def posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = {"posts": F.count(F.lit(1)), "originals": F.count_if("original")}
    return profile.dense_buckets(_times(spark, tables_dir), "t", "hour", 3600, "hour", counts)


def posts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = {"posts": F.count(F.lit(1)), "originals": F.count_if("original")}
    return profile.dense_buckets(_times(spark, tables_dir), "t", "minute", 60, "minute", counts)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    originals = _raw(spark, tables_dir).where(F.col("retweeted_status").isNull())
    entries = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                        for c in ("retweet_count", "favorite_count")])
    hist = profile.equal_width_histogram(originals.select(F.inline(entries)), bins)
    return hist.select("measure", F.col("bin").cast("int"), "bin_lo", "bin_hi", "count")


def mention_flags(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    return one_per_id(_raw(spark, tables_dir).select("id", *[tx.mention_flag("full_text", s).alias(f"{s}_mention") for s in subjects]))


def mention_counts(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """How many archive rows do (1) and don't (-1) mention each subject."""
    flags = F.array(*[F.struct(F.lit(s).alias("subject"), tx.mention_flag("full_text", s).cast("int").alias("mention")) for s in subjects])
    return _raw(spark, tables_dir).select(F.inline(flags)).groupBy("subject", "mention").agg(F.count(F.lit(1)).alias("count"))


def with_content_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``words``: word tokens whose lower-case form is neither an English stop word nor an extra one."""
    lists = StopLists(stop_words)
    lowered = lambda text: F.transform(tx.word_tokens(text), F.lower)
    dropped = lambda t: t.isin(EXTRA_STOP_WORDS) | lists.contains(t, "english")
    posts = lists.beside(posts, "full_text", lowered)
    return posts.withColumn("words", F.filter(tx.word_tokens("full_text"), lambda t: ~dropped(F.lower(t)))).drop(lists.FOUND)


def _content_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _raw(spark, tables_dir).select("id", "full_text")
    return with_content_words(posts, read_table(spark, tables_dir, "stop_words")).select("id", "words")


def content_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_id(_content_words(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = _content_words(spark, tables_dir).select(F.explode("words").alias("word"))
    return words.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    top = profile.top_k(word_counts(spark, tables_dir), "word", k)
    return top.select(F.col("rank").cast("int"), "word", "count")


def systematic_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Every ``n``-th row of the archive in (id, reposts, favourites) order.

    Only the sort keys are sorted: running sums of their counts tell which keys hold a
    position that is wanted.  The posts with these keys are read afterwards, so the
    texts of all others never leave the archive.
    """
    rows = _raw(spark, tables_dir).select(*POST_COLUMNS)
    keys = ["id", "retweet_count", "favorite_count"]
    last = F.col("cum_count")
    before = last - F.col("count")
    counted = ordering.running_sums(rows.groupBy(*keys).count(), keys, ["count"])
    chosen = store_intermediate(counted.where(F.floor(last / n) > F.floor(before / n)).select(*[F.col(k).alias(f"_{k}") for k in keys], before.alias("_before")), "sample-keys")
    chosen = F.broadcast(chosen) if fits(chosen, BROADCAST_LIMIT) else chosen
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("created_at", "full_text"))
    found = rows.join(chosen, same).withColumn("position", F.col("_before") + place)
    return found.where(F.col("position") % n == 0).select("position", *POST_COLUMNS)
