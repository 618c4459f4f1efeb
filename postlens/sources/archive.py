"""The status archive and the topic/day archive of live documents.

* ``read_status_archive`` reads hydrated statuses (JSON Lines or Parquet)
  with the declared nested schema; malformed JSON fails the run.
* ``flatten_archive`` keeps the six archive fields of each status.
* ``decode_documents`` decodes exported index documents, keeping
  undecodable ones visible in ``corrupt_record`` instead of failing.
* ``recover_documents`` takes documents apart that were written without escaping.
* ``merge_statuses`` keeps a stored table with the newest version of each status.
* ``write_topic_archive`` writes decoded documents partitioned by topic and
  event date, replacing only the partitions present in the batch.
* ``read_topic_archive`` reads the archive back with partition pruning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.functions.dates import parse_document_time
from postlens.sources.tables import store_intermediate

DOC_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt_record",
    "allowSingleQuotes": "true",
}
ARCHIVE_COLUMNS = ["topic", "day", "username", "content", "location", "date", "corrupt_record"]


def read_status_archive(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Hydrated statuses with the declared schema; a malformed JSON line fails the run."""
    reader = spark.read.schema(schemas.RAW_POST)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def flatten_archive(raw: DataFrame) -> DataFrame:
    """The six archive fields of each status, values carried unchanged."""
    return raw.select(
        "id",
        F.col("user.location").alias("location"),
        F.col("user.verified").alias("verified"),
        F.col("full_text").alias("content"),
        "retweet_count",
        F.col("created_at").alias("date"),
    )


def ingest_archive(raw: DataFrame, target: str) -> DataFrame:
    """Flatten statuses, overwrite ``target`` with every file of the result, read it back."""
    flatten_archive(raw).write.mode("overwrite").parquet(target)
    return raw.sparkSession.read.schema(schemas.ARCHIVE_POST).parquet(target)


def decode_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Decode JSON document text into the four live-post fields.

    Double- or single-quoted strings decode; any other defect makes the row
    corrupt: its fields are NULL and ``corrupt_record`` holds the text.
    """
    text = F.col(doc_col)
    # Parsed once in its own projection, then read field by field.
    staged = docs.withColumn("_parsed", F.from_json(text, schemas.LIVE_POST, DOC_JSON_OPTIONS))
    parsed = F.col("_parsed")
    is_object = F.trim(text).startswith("{") & F.trim(text).endswith("}")
    staged = staged.withColumn("_bad", parsed.isNull() | parsed["corrupt_record"].isNotNull() | ~is_object)
    bad = F.col("_bad")
    cols = [F.when(~bad, parsed[f]).alias(f) for f in schemas.LIVE_POST_FIELDS]
    others = [c for c in docs.columns if c != doc_col]
    return staged.select(*others, *cols, F.when(bad, text).alias("corrupt_record"))


def recover_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Take documents apart whose values were pasted between quotes without escaping.

    Values are found by the field names around them and kept character by
    character: the name ends at the first content field, the date starts after the
    last date field, the location after the last location field before that.
    ``intact`` tells whether the text is valid JSON with the same values.  Text that
    isn't such a document gives NULL values and is not intact.
    """
    doc = F.col(doc_col)
    opening, content, location, date = '{"username":"', '","content":"', '","location":"', '","date":"'

    def before(text, tail, mark: str):
        """``text`` without ``mark`` and the ``tail`` after it."""
        return F.left(text, F.length(text) - F.length(tail) - len(mark))

    whole = doc.startswith(opening) & doc.endswith('"}') & doc.contains(content) & doc.contains(location) & doc.contains(date)
    staged = docs.withColumn("_body", F.when(whole, F.substring(doc, F.lit(len(opening) + 1), F.length(doc) - len(opening) - 2)))
    staged = staged.withColumn("username", F.substring_index("_body", content, 1))
    staged = staged.withColumn("_body", F.substring(F.col("_body"), F.length("username") + len(content) + 1, F.length("_body")))
    staged = staged.withColumn("date", F.substring_index("_body", date, -1)).withColumn("_body", before(F.col("_body"), F.col("date"), date))
    staged = staged.withColumn("location", F.substring_index("_body", location, -1)).withColumn("content", before(F.col("_body"), F.col("location"), location))
    fields = ["username", "content", "location", "date"]
    strict = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowBackslashEscapingAnyCharacter": "false"}
    staged = staged.withColumn("_parsed", F.from_json(doc, ", ".join(f"{f} string" for f in fields), strict))
    same = reduce(lambda a, b: a & b, [F.col("_parsed")[f] == F.col(f) for f in fields])
    return staged.select(*docs.columns, *fields, F.coalesce(same, F.lit(False)).alias("intact"))


# Ids of one partition of the merged status table.  Ids grow with time, so a batch of
# new statuses touches the latest partitions only.
IDS_PER_PARTITION = 1 << 48
MERGED_STATUS = "id bigint, user_id bigint, created_at string, content string, retweet_count bigint, favorite_count bigint, id_range bigint"


def _newest(statuses: DataFrame) -> DataFrame:
    """One whole row per id: the one with the highest counts, NULL being lowest."""
    version = F.struct("retweet_count", "favorite_count", "created_at", "content", "user_id")
    newest = statuses.groupBy("id", "id_range").agg(F.max(version).alias("_v")).select("id", "id_range", "_v.*")
    return newest.select("id", "user_id", "created_at", "content", "retweet_count", "favorite_count", "id_range")


def merge_statuses(raw: DataFrame, table: str) -> None:
    """Merge hydrated statuses into the table at ``table``, which holds each status once, with its newest counts.

    The order of batches doesn't matter and merging one again changes nothing, so
    a failed merge is mended by running it again.  Only partitions that the batch
    touches are read and written.
    """
    spark = raw.sparkSession
    batch = raw.select("id", F.col("user.id").alias("user_id"), "created_at", F.col("full_text").alias("content"), "retweet_count", "favorite_count",
                       F.floor(F.col("id") / IDS_PER_PARTITION).alias("id_range"))
    spark.createDataFrame([], MERGED_STATUS).write.mode("ignore").partitionBy("id_range").parquet(table)
    touched = [r["id_range"] for r in batch.select("id_range").distinct().collect()]
    stored = read_merged_statuses(spark, table).where(F.col("id_range").isin(touched))
    # Stored first, because the write replaces files that the merge reads.
    merged = store_intermediate(_newest(stored.unionByName(batch)), "merged")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(table)


def read_merged_statuses(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(MERGED_STATUS).parquet(table)


def with_event_day(decoded: DataFrame) -> DataFrame:
    """Add ``day``: the UTC date of the document's event time (NULL if unknown)."""
    ts = parse_document_time(F.col("date"))
    return decoded.withColumn("day", F.to_date(F.to_utc_timestamp(ts, F.current_timezone())))


def write_topic_archive(decoded: DataFrame, root: str) -> None:
    """Write documents under ``root`` partitioned by topic and event day.

    Dynamic partition overwrite replaces only the partitions present in the
    batch; rows without a day go to the NULL-day partition.  Rows are brought
    together by topic and day, so that many input tasks don't leave many small
    files, and adaptive execution splits a hot topic-day over several writers.
    """
    (with_event_day(decoded).select(*ARCHIVE_COLUMNS)
     .hint("rebalance", F.col("topic"), F.col("day"))
     .sortWithinPartitions("topic", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "day").parquet(root))


ARCHIVE_READ_SCHEMA = T.StructType(
    [f for f in schemas.ARCHIVED_DOC.fields if f.name not in ("topic", "day")]
    + [T.StructField("topic", T.StringType()), T.StructField("day", T.DateType())]
)


def read_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every topic/day partition under ``root``."""
    return spark.read.schema(ARCHIVE_READ_SCHEMA).parquet(root).select(*ARCHIVE_COLUMNS)


def scan_topic_days(spark: SparkSession, root: str, topic: str, days: list) -> DataFrame:
    """One topic's archive for the listed days; the filter prunes partitions."""
    df = read_topic_archive(spark, root)
    if not days:
        return df.where(F.lit(False))
    return df.where((F.col("topic") == topic) & F.col("day").isin(list(days)))


def concat_tables(tables: list[DataFrame]) -> DataFrame:
    """UNION ALL of tables with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), tables)
