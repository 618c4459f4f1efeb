"""Streaming jobs run to completion over the given tables, with results read back.

Each job gets fresh output and checkpoint folders under the shared job
folder, consumes the table's files as a stream with ``availableNow`` and
returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import routing
from postlens.plans.enrichment import SUBJECTS
from postlens.session import job_dir
from postlens.sources import archive
from postlens.sources.tables import read_table
from postlens.streaming import live

STATUS_FILES = "status_stream.parquet"
INDEX_FILES = "index_docs.parquet"


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    root = job_dir(spark, "live-ingest")
    live.run_live_ingest(spark, tables_dir, STATUS_FILES, f"{root}/out", f"{root}/checkpoint")
    return f"{root}/out"


def _published(spark: SparkSession, out: str) -> DataFrame:
    return live.decode_records(live.read_sink(spark, f"{out}/records"))


def live_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _published(spark, _ingest(spark, tables_dir))
    return rec.select(*routing.WIRE_COLUMNS)


def stream_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    seq = live.read_sink(spark, f"{_ingest(spark, tables_dir)}/sequence")
    return seq.select("topic", "seq", "status_id", "received_at")


def stream_publish(spark: SparkSession, tables_dir: str, record_format: str = "avro") -> DataFrame:
    """Publish wire records per topic as encoded messages in ``record_format`` files; decode them."""
    root = job_dir(spark, "publish")
    live.run_live_ingest(spark, tables_dir, STATUS_FILES, f"{root}/out", f"{root}/checkpoint",
                         record_format=record_format)
    rec = live.decode_records(live.read_sink(spark, f"{root}/out/records", record_format))
    return rec.select("topic", "seq", "name", "screename", "location", "tweet_content", "tweet_time")


def stream_dual_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _ingest(spark, tables_dir)
    landing = live.read_sink(spark, f"{out}/documents").groupBy("topic").agg(F.count(F.lit(1)).alias("landing_rows"))
    stream = live.read_sink(spark, f"{out}/records").groupBy("topic").agg(F.count(F.lit(1)).alias("stream_rows"))
    both = landing.join(stream, "topic", "full")
    return both.select("topic", F.coalesce("landing_rows", F.lit(0)).alias("landing_rows"),
                       F.coalesce("stream_rows", F.lit(0)).alias("stream_rows"))


def stream_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _ingest(spark, tables_dir)
    root = job_dir(spark, "search-table")
    live.run_stream_to_index(spark, f"{out}/records", f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select("topic", "id", "username", "content", "location", "date")


def stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-archive")
    live.run_stream_archive(spark, tables_dir, INDEX_FILES, f"{root}/archive", f"{root}/checkpoint")
    return archive.read_topic_archive(spark, f"{root}/archive")


def stream_posts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "posts-per-minute")
    live.run_posts_per_minute(spark, tables_dir, STATUS_FILES, f"{root}/sink", f"{root}/checkpoint")
    return live.posts_per_minute(spark, f"{root}/sink")


def stream_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's hashtags of the live stream, those that grew most over the hour before first."""
    root = job_dir(spark, "hashtags-per-hour")
    live.run_hashtags_per_hour(spark, tables_dir, STATUS_FILES, f"{root}/sink", f"{root}/checkpoint")
    return live.trending_hashtags(spark, f"{root}/sink")


def stream_state_sentiment(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    root = job_dir(spark, "state-sentiment")
    live.run_state_sentiment(spark, tables_dir, STATUS_FILES, f"{root}/out", f"{root}/checkpoint",
                             read_table(spark, tables_dir, "us_states"), read_table(spark, tables_dir, "us_cities"),
                             read_table(spark, tables_dir, "lexicon"), subjects)
    return live.state_sentiment_result(spark, f"{root}/out", subjects)
