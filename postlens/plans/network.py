"""How posts and accounts hang together: reply threads, repost cascades, influence and segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import parse_archive_time
from postlens.operators import graph
from postlens.plans.influence import FEATURES, SEED
from postlens.sources.tables import read_table, store_intermediate


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole conversations: posts joined by replies over any number of steps, with their size and time.

    A thread is named after its smallest post id.  Posts that were replied to but
    aren't in the archive count as missing ones.
    """
    raw = _raw(spark, tables_dir)
    links = store_intermediate(raw.where(F.col("in_reply_to_status_id").isNotNull())
                               .select(F.col("id").alias("a"), F.col("in_reply_to_status_id").alias("b")).distinct(), "replies")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    threads = nodes.join(graph.connected_components(links), "node", "left").select("node", F.coalesce("component", "node").alias("thread_id"))
    posts = raw.select("id", F.col("user.id").alias("author"), parse_archive_time("created_at").alias("time"))
    return threads.join(posts, threads["node"] == posts["id"], "left").groupBy("thread_id").agg(
        F.count_distinct("node").alias("posts"),
        F.count_if(F.col("id").isNull()).alias("missing"),
        F.count_distinct("author").alias("authors"),
        F.min("time").alias("first_post"), F.max("time").alias("last_post"))


def _reposted(raw: DataFrame, field: str, kind: str):
    """A field of the reposted status; null unless the JSON text is an object that holds a value of that kind."""
    return F.from_json(raw["retweeted_status"], f"{field} {kind}")[field]


def _half_time(reposts: DataFrame) -> DataFrame:
    """(original_id, half): when half of an original's reposts had been made.

    The hour is found first, then the second within it, so that a post with very
    many reposts sorts its hours and one hour's seconds, not its reposts.
    """
    hour = F.date_trunc("hour", "time")
    seconds = store_intermediate(reposts.where(F.col("time").isNotNull()).groupBy("original_id", hour.alias("hour"), "time")
                                 .agg(F.count("*").alias("n")), "repost_times")
    so_far = lambda order: Window.partitionBy("original_id").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (seconds.groupBy("original_id", "hour").agg(F.sum("n").alias("n"))
             .withColumn("upto", F.sum("n").over(so_far("hour")))
             .withColumn("middle", F.ceil(F.sum("n").over(Window.partitionBy("original_id")) / 2))
             .where((F.col("upto") >= F.col("middle")) & (F.col("upto") - F.col("n") < F.col("middle")))
             .select("original_id", "hour", (F.col("middle") - F.col("upto") + F.col("n")).alias("position")))
    return (seconds.join(hours, ["original_id", "hour"]).withColumn("upto", F.sum("n").over(so_far("time")))
            .where("upto >= position").groupBy("original_id").agg(F.min("time").alias("half")))


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how fast each reposted post spread: reposts, accounts, their followers, and the time to half of the reposts."""
    raw = _raw(spark, tables_dir)
    rows = raw.where(F.col("retweeted_status").isNotNull()).select(
        _reposted(raw, "id", "bigint").alias("original_id"), "id", F.col("user.id").alias("account"),
        F.col("user.followers_count").alias("followers"), parse_archive_time("created_at").alias("time"))
    rows = store_intermediate(rows.where(F.col("original_id").isNotNull()), "reposts")
    reposts = rows.groupBy("original_id", "id").agg(F.min("time").alias("time"))
    spread = reposts.groupBy("original_id").agg(F.count("*").alias("reposts"), F.min("time").alias("first_repost"), F.max("time").alias("last_repost"))
    reach = (rows.where(F.col("account").isNotNull()).groupBy("original_id", "account").agg(F.max("followers").alias("followers"))
             .groupBy("original_id").agg(F.count("*").alias("accounts"), F.sum("followers").alias("reach")))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (spread.join(reach, "original_id", "left").join(_half_time(reposts), "original_id", "left")
            .select("original_id", "reposts", none("accounts"), none("reach"), "first_repost", "last_repost",
                    (F.unix_seconds("half") - F.unix_seconds("first_repost")).alias("half_seconds")))


def repost_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by their pull in the repost network, where a repost by an influential account weighs more.

    Every author and every reposted author has a score; all scores sum to 1.
    Reposts of oneself don't count.
    """
    raw = _raw(spark, tables_dir)
    author = F.when(F.col("retweeted_status").isNotNull(), _reposted(raw, "user", "struct<id: bigint>")["id"])
    rows = raw.select("id", F.col("user.id").alias("source"), author.alias("target")).distinct()
    rows = store_intermediate(rows, "repost_links")
    nodes = rows.select(F.explode(F.array("source", "target")).alias("node")).where(F.col("node").isNotNull()).distinct()
    links = store_intermediate(rows.where("source != target").groupBy("source", "target").agg(F.count("*").alias("weight")), "repost_weights")
    reposts = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("reposts"))
    return (graph.link_scores(nodes, links).join(reposts, "node", "left")
            .select(F.col("node").alias("user_id"), F.coalesce("reposts", F.lit(0)).alias("reposts"), "score"))


def account_points(raw: DataFrame) -> DataFrame:
    """(user_id, features): each account's largest audience and activity counts, on a log scale, centred and scaled."""
    u = "user."
    highest = raw.where(F.col("user.id").isNotNull()).groupBy(F.col("user.id").alias("user_id")).agg(*[F.max(u + c).alias(c) for c in FEATURES])
    points = highest.dropna(subset=FEATURES).select("user_id", *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in FEATURES])
    points = store_intermediate(points, "accounts")
    stats = points.agg(*[F.avg(c).alias(f"mean_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"dev_{c}") for c in FEATURES]).first()
    scaled = [(F.col(c) - stats[f"mean_{c}"]) / stats[f"dev_{c}"] if stats[f"dev_{c}"] else F.lit(0.0) for c in FEATURES]
    return points.select("user_id", F.array(*scaled).alias("features"))


def account_segments(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Accounts in ``k`` segments by audience and activity size (k-means until the centres rest)."""
    points = store_intermediate(account_points(_raw(spark, tables_dir)).withColumn("fv", array_to_vector("features")), "points")
    if points.isEmpty():
        return points.select("user_id", F.lit(0).alias("segment"))
    model = KMeans(featuresCol="fv", predictionCol="segment", k=k, maxIter=200, tol=1e-4, seed=SEED).fit(points)
    return model.transform(points).select("user_id", "segment")
