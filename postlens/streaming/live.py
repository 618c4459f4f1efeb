"""Structured Streaming jobs over live statuses and exported index documents.

Every job reads a file source (what matches a name pattern in a folder: files,
or tables stored as folders of files), keeps its progress in a checkpoint
folder, and runs with ``availableNow``: it consumes what has landed and stops,
so a rerun with no new files adds nothing and a restart resumes after the last
committed batch.

Exactly-once output comes from two mechanisms:

* file sinks (archive, search table) are transactional per batch;
* ``foreachBatch`` sinks write each batch into its own ``batch_id``
  partition with dynamic partition overwrite, so a replayed batch replaces
  its own output instead of adding to it.  Every batch notes the last
  sequence number of all topics so far in the checkpoint folder, and reads
  what the batch before it noted.  A replay therefore numbers its rows exactly
  as the first attempt did, and a batch costs the same however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.functions.text import hashtags
from postlens.operators import geo, ordering, routing, sentiment
from postlens.sources import archive
from postlens.sources.tables import store_intermediate

# File formats of the topic streams: a short name and the data source that writes it.
RECORD_FORMATS = {
    "parquet": "parquet",
    "json": "json",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}
RECORD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("screename", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("tweet_content", T.StringType()), T.StructField("tweet_time", T.StringType()),
    T.StructField("status_id", T.LongType()),
])


def read_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A stream of what matches ``pattern`` in ``folder``: Parquet files, and tables stored as folders of such files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The braces make any name a pattern; Spark streams a single file only from a pattern.
    return reader.parquet(f"{folder}/{{{pattern}}}")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str], fmt: str = "parquet") -> None:
    """Write one micro-batch into its own partition, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").format(fmt).save(path))


def _earlier_batches(spark: SparkSession, path: str, schema: str, partitions: list[str], batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` wrote to a table, which is created empty if it doesn't exist."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions, "batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


COUNTERS = "topic string, last_seq bigint"


def counters_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Last sequence number per topic after all batches before ``batch_id``, as the last of them noted it."""
    return spark.read.schema(COUNTERS).parquet(f"{path}/{batch_id - 1}") if batch_id else spark.createDataFrame([], COUNTERS)


def ingest_batch(routed: DataFrame, batch_id: int, out_root: str, checkpoint: str,
                 record_format: str = "parquet") -> None:
    """Number one micro-batch per topic and deliver records and documents.

    Records go to one folder per topic as encoded messages in
    ``record_format`` files, in the order of their numbers within and between
    files; documents go to the search landing.
    """
    spark = routed.sparkSession
    counters = f"{checkpoint}/counters"
    prev = counters_before(spark, counters, batch_id)
    numbered = ordering.number_within(routed, "topic", ["received_at", "status_id"], out="_local_seq")
    numbered = (numbered.join(F.broadcast(prev), "topic", "left")
                .withColumn("seq", F.col("_local_seq") + F.coalesce("last_seq", F.lit(0)))
                .drop("_local_seq", "last_seq")).persist()
    wire = routing.wire_records(numbered)
    published = (wire.select("topic", "seq", routing.message_value(wire).alias("value"))
                 .repartitionByRange("topic", "seq").sortWithinPartitions("topic", "seq"))
    _overwrite_batch(published, f"{out_root}/records", batch_id, ["topic"], RECORD_FORMATS[record_format])
    docs = routing.documents(wire, keep_seq=True)
    _overwrite_batch(docs, f"{out_root}/documents", batch_id, ["topic"])
    seqs = numbered.select("topic", "seq", "status_id", "received_at")
    _overwrite_batch(seqs, f"{out_root}/sequence", batch_id, ["topic"])
    last = numbered.select("topic", F.col("seq").alias("last_seq")).unionByName(prev).groupBy("topic").agg(F.max("last_seq").alias("last_seq"))
    last.coalesce(1).write.mode("overwrite").parquet(f"{counters}/{batch_id}")
    numbered.unpersist()


def run_live_ingest(spark: SparkSession, source_dir: str, pattern: str, out_root: str, checkpoint: str,
                    keywords: list[str] = routing.KEYWORDS, case_sensitive: bool = True,
                    max_files: int | None = None, record_format: str = "parquet") -> None:
    """Route the status stream to topics and deliver numbered records and documents."""
    statuses = read_stream(spark, source_dir, pattern, schemas.STATUS, max_files)
    routed = routing.route(statuses, keywords, case_sensitive).select(*routing.ROUTE_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, out_root, checkpoint, record_format)

    _run(routed.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query"))


def decode_records(published: DataFrame) -> DataFrame:
    """Wire records back from encoded topic messages."""
    r = F.from_json("value", RECORD_SCHEMA)
    return published.select(
        "topic", "seq", r["name"].alias("name"), r["screename"].alias("screename"), r["location"].alias("location"),
        r["tweet_content"].alias("tweet_content"), F.to_timestamp(r["tweet_time"]).alias("tweet_time"),
        r["id"].alias("message_id"), r["status_id"].alias("status_id"))


def read_sink(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A foreachBatch sink's rows (without the batch partition column)."""
    if fmt == "json":
        schema = "seq bigint, value string, batch_id bigint, topic string"
        return spark.read.schema(schema).json(path).drop("batch_id")
    return spark.read.format(RECORD_FORMATS[fmt]).load(path).drop("batch_id")


def run_stream_to_index(spark: SparkSession, records_dir: str, table: str, checkpoint: str) -> None:
    """Replay published topic records into the search table (checkpointed append)."""
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()),
                           T.StructField("batch_id", T.LongType()), T.StructField("topic", T.StringType())])
    published = spark.readStream.schema(schema).parquet(records_dir)
    rec = decode_records(published)
    docs = routing.documents(rec)
    _run(docs.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table))


def run_stream_archive(spark: SparkSession, source_dir: str, pattern: str, root: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Archive landing documents by topic and event day, each row exactly once."""
    docs = read_stream(spark, source_dir, pattern, schemas.INDEX_DOC, max_files)
    dated = archive.with_event_day(archive.decode_documents(docs)).select(*archive.ARCHIVE_COLUMNS)
    writer = (dated.writeStream.format("parquet").partitionBy("topic", "day")
              .option("checkpointLocation", checkpoint).option("path", root))
    _run(writer)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The earliest delivery of each status in a batch (received time, then content), with its event day."""
    order = F.struct("received_at", "text", "user_location", "created_at")
    first = batch.groupBy("status_id").agg(F.min_by(order, order).alias("_f"))
    return first.select("status_id", "_f.*").withColumn("day", F.to_date("created_at"))


def unseen(firsts: DataFrame, batch_id: int, checkpoint: str, key: tuple[str, ...] = ("status_id",)) -> DataFrame:
    """The rows whose ``key`` no earlier batch had; the keys are noted for later batches.

    A redelivered status keeps its creation time, so keys are kept by event day and
    a batch is compared with its own days only, however late it arrives.  A
    replayed batch replaces the keys that its first attempt noted.
    """
    spark, path = firsts.sparkSession, f"{checkpoint}/seen"
    types = dict(firsts.dtypes)
    seen = _earlier_batches(spark, path, ", ".join(f"{k} {types[k]}" for k in key) + ", batch_id bigint, day date", ["day"], batch_id)
    days = [r["day"] for r in firsts.select("day").distinct().collect()]
    seen = seen.where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull()).select(*key)
    # Stored, because the next line changes a table that this one reads.
    fresh = store_intermediate(firsts.join(seen, list(key), "left_anti"), "fresh")
    _overwrite_batch(fresh.select(*key, "day"), path, batch_id, ["day"])
    return fresh


def run_posts_per_minute(spark: SparkSession, source_dir: str, pattern: str, sink: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Distinct statuses per event-time minute, added up batch by batch, late arrivals included."""
    statuses = read_stream(spark, source_dir, pattern, schemas.STATUS, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(first_deliveries(batch), batch_id, checkpoint)
        counts = fresh.groupBy(F.date_trunc("minute", "created_at").alias("minute")).agg(F.count(F.lit(1)).alias("statuses"))
        _overwrite_batch(counts, sink, batch_id, [])

    _run(statuses.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query"))


def posts_per_minute(spark: SparkSession, sink: str) -> DataFrame:
    """(minute, statuses) over all batches so far."""
    return spark.read.schema("minute timestamp, statuses bigint, batch_id bigint").parquet(sink).groupBy("minute").agg(
        F.sum("statuses").alias("statuses"))


def run_hashtags_per_hour(spark: SparkSession, source_dir: str, pattern: str, sink: str, checkpoint: str,
                          max_files: int | None = None) -> None:
    """Distinct statuses per event hour and lower-cased hashtag, added up batch by batch, late arrivals included."""
    statuses = read_stream(spark, source_dir, pattern, schemas.STATUS, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        tags = batch.select("status_id", F.date_trunc("hour", "created_at").alias("hour"), F.to_date("created_at").alias("day"),
                            F.explode(F.transform(hashtags("text"), F.lower)).alias("tag")).distinct()
        fresh = unseen(tags, batch_id, checkpoint, ("status_id", "hour", "tag"))
        _overwrite_batch(fresh.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("statuses")), sink, batch_id, [])

    _run(statuses.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query"))


def trending_hashtags(spark: SparkSession, sink: str) -> DataFrame:
    """(hour, tag, statuses, growth, rank) over all batches so far: each hour's tags by their growth over the hour before."""
    counts = (spark.read.schema("hour timestamp, tag string, statuses bigint, batch_id bigint").parquet(sink)
              .groupBy("hour", "tag").agg(F.sum("statuses").alias("statuses")))
    earlier = Window.partitionBy("tag").orderBy("hour")
    follows = F.lag("hour").over(earlier) == F.col("hour") - F.expr("interval 1 hour")
    growth = F.col("statuses") - F.when(follows, F.lag("statuses").over(earlier)).otherwise(0)
    ranked = ordering.number_within(counts.withColumn("growth", growth), "hour", [F.desc("growth"), F.desc("statuses"), F.asc("tag")], "rank")
    return ranked.select("hour", "tag", "statuses", "growth", F.col("rank").cast("int"))


def state_sentiment_batch(batch: DataFrame, batch_id: int, root: str, checkpoint: str, states: DataFrame,
                          cities: DataFrame, lexicon: DataFrame, subjects: list[str]) -> None:
    """Fold one micro-batch into per-state partial sums, each status counted once."""
    fresh = unseen(first_deliveries(batch), batch_id, checkpoint)
    texts = fresh.where(F.col("text").isNotNull())
    located = geo.resolve_location(texts, "user_location", "parsed_location", states, cities, drop_unresolved=True)
    scored = sentiment.add_text_subject_sentiment(located, "text", lexicon, subjects)
    cols = [sentiment.score_column(s) for s in subjects]
    partial = scored.groupBy("parsed_location").agg(F.count(F.lit(1)).alias("statuses"),
                                                    *[F.sum(c).alias(c) for c in cols])
    _overwrite_batch(partial, f"{root}/partials", batch_id, [])


def run_state_sentiment(spark: SparkSession, source_dir: str, pattern: str, root: str, checkpoint: str,
                        states: DataFrame, cities: DataFrame, lexicon: DataFrame,
                        subjects: list[str], max_files: int | None = None) -> None:
    """Per-state subject sentiment over first deliveries, folded in batch by batch."""
    statuses = read_stream(spark, source_dir, pattern, schemas.STATUS, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        state_sentiment_batch(batch, batch_id, root, checkpoint, states, cities, lexicon, subjects)

    _run(statuses.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query"))


def state_sentiment_result(spark: SparkSession, root: str, subjects: list[str]) -> DataFrame:
    """Per-state averages from the partial sums of every batch."""
    cols = [sentiment.score_column(s) for s in subjects]
    parts = spark.read.parquet(f"{root}/partials")
    agg = parts.groupBy("parsed_location").agg(F.sum("statuses").alias("statuses"),
                                               *[F.sum(c).alias(c) for c in cols])
    # Rounded as batch averages are, so the result does not depend on summation order.
    return agg.select("parsed_location", "statuses",
                      *[F.round(F.col(c) / F.col("statuses"), 10).alias(c) for c in cols])
