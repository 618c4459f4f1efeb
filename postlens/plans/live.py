"""Live-document jobs: decoding, the topic/day archive, landing retention, routing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import document_epoch_millis
from postlens.operators import ordering, routing
from postlens.plans.enrichment import parse_documents
from postlens.session import job_dir
from postlens.sources import archive
from postlens.sources.tables import read_table

ARCHIVE_DAYS = [dt.date(2024, 10, 29), dt.date(2024, 10, 31)]
PURGE_CUTOFF = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic, event day and the ``topic/MMdd`` folder label of each document."""
    dated = archive.with_event_day(parse_documents(spark, tables_dir))
    label = F.when(F.col("day").isNotNull(), F.concat_ws("/", "topic", F.date_format("day", "MMdd")))
    return dated.select("topic", "date", "day", label.alias("label"))


def decode_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded documents in the search-hit shape returned to clients."""
    docs = parse_documents(spark, tables_dir).where(F.col("corrupt_record").isNull())
    return docs.select(
        F.col("username").alias("screename"),
        F.lit(None).cast("string").alias("name"),
        F.col("content").alias("tweet_content"),
        "location",
        document_epoch_millis("date").alias("tweet_time"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lng"),
    )


def scan_index(spark: SparkSession, tables_dir: str, topic: str = "pellam") -> DataFrame:
    """All decoded documents of one topic (exact, case-sensitive match)."""
    return parse_documents(spark, tables_dir).where(F.col("topic") == topic).drop("topic")


def _build_archive(spark: SparkSession, tables_dir: str) -> str:
    """Write every decoded document into a fresh topic/day archive; return its root."""
    root = job_dir(spark, "topic-archive")
    archive.write_topic_archive(parse_documents(spark, tables_dir), root)
    return root


def write_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.read_topic_archive(spark, _build_archive(spark, tables_dir))


def scan_topic_days(spark: SparkSession, tables_dir: str, topic: str = "vantor",
                    days: list = ARCHIVE_DAYS) -> DataFrame:
    return archive.scan_topic_days(spark, _build_archive(spark, tables_dir), topic, days)


def scan_topic(spark: SparkSession, tables_dir: str, topic: str = "vantor") -> DataFrame:
    """One topic's whole archive, whatever the day; only that topic's folders are read."""
    return archive.read_topic_archive(spark, _build_archive(spark, tables_dir)).where(F.col("topic") == topic)


def scan_all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.read_topic_archive(spark, _build_archive(spark, tables_dir))


def concat_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three topic tables with differently ordered columns, stacked by name."""
    docs = parse_documents(spark, tables_dir)
    cols = docs.columns
    parts = [
        docs.where(F.col("topic") == "virus").select(*cols),
        docs.where(F.col("topic") == "vantor").select(*reversed(cols)),
        docs.where(F.col("topic") == "pellam").select(*cols[3:], *cols[:3]),
    ]
    return archive.concat_tables(parts).select(*cols)


def purge_archived(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = PURGE_CUTOFF) -> DataFrame:
    """Landing rows whose (topic, doc) the archive does not hold yet.

    The archive write finishes (and is read back) before the retained rows
    are computed and written as the new landing, so a failed archive write
    never loses landing rows.
    """
    landing = read_table(spark, tables_dir, "index_docs")
    archived_path = job_dir(spark, "archived-docs")
    landing.where(F.col("indexed_at") < F.lit(cutoff)).select("topic", "doc").write.mode("overwrite").parquet(archived_path)
    archived = spark.read.parquet(archived_path)
    retained = landing.join(archived, ["topic", "doc"], "left_anti")
    new_landing = job_dir(spark, "landing")
    retained.write.mode("overwrite").parquet(new_landing)
    return spark.read.schema(retained.schema).parquet(new_landing).select("topic", "doc", "indexed_at")


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_stream")


def stream_track(spark: SparkSession, tables_dir: str, keywords: list[str] = routing.KEYWORDS) -> DataFrame:
    return routing.track(_statuses(spark, tables_dir), keywords)


def stream_route(spark: SparkSession, tables_dir: str, keywords: list[str] = routing.KEYWORDS,
                 case_sensitive: bool = True) -> DataFrame:
    routed = routing.route(_statuses(spark, tables_dir), keywords, case_sensitive)
    return routed.select(*routing.ROUTE_COLUMNS)


def sequenced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed statuses numbered per topic in arrival order."""
    routed = stream_route(spark, tables_dir)
    return ordering.number_within(routed, "topic", ["received_at", "status_id"])


def to_wire_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.wire_records(sequenced(spark, tables_dir))


def to_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.documents(to_wire_record(spark, tables_dir))


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append routed statuses as JSON documents under one folder per topic; read them back."""
    routed = stream_route(spark, tables_dir).withColumn("seq", F.lit(None).cast("bigint"))
    docs = routing.document_json(routing.documents(routing.wire_records(routed)))
    landing = job_dir(spark, "documents")
    docs.write.mode("append").partitionBy("topic").text(landing)
    back = spark.read.text(landing)
    return back.select("topic", F.col("value").alias("doc"))


def posts_per_hour_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live activity per topic: distinct routed statuses per UTC event hour.

    Redeliveries count once; a late delivery counts in the hour it was
    written.  Counting distinct ids per (topic, hour) is a partial
    aggregate, so the busiest topic costs a few rows per task in the shuffle.
    """
    routed = stream_route(spark, tables_dir)
    return routed.groupBy("topic", F.date_trunc("hour", "created_at").alias("hour")).agg(F.count_distinct("status_id").alias("statuses"))
