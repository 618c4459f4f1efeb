"""Streams equal the batch result, survive restarts and replays, and add nothing on reruns."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.operators import ordering
from postlens.plans import live as live_plans
from postlens.plans import streams
from postlens.sources import archive
from postlens.sources.tables import read_table
from postlens.streaming import live


def _split_landing(spark, table, time_col, landing):
    """Land a table as two files, earlier and later half, appended one at a time."""
    cut = table.agg(F.percentile_approx(time_col, 0.5)).first()[0]
    first = table.where(F.col(time_col) <= cut)
    second = table.where(F.col(time_col) > cut)
    return first, second, cut


def test_live_ingest_restart_and_replay(spark, tiny_dir):
    statuses = read_table(spark, tiny_dir, "status_stream")
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    first, second, _ = _split_landing(spark, statuses, "received_at", landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    live.run_live_ingest(spark, landing, "*.parquet", out, ck)
    n1 = live.read_sink(spark, f"{out}/sequence").count()
    second.coalesce(1).write.mode("append").parquet(landing)
    live.run_live_ingest(spark, landing, "*.parquet", out, ck)
    live.run_live_ingest(spark, landing, "*.parquet", out, ck)
    seq = live.read_sink(spark, f"{out}/sequence").select("topic", "seq", "status_id", "received_at")
    batch = live_plans.sequenced(spark, tiny_dir).select("topic", "seq", "status_id", "received_at")
    assert n1 > 0
    assert sorted(seq.collect()) == sorted(batch.collect())
    docs = live.read_sink(spark, f"{out}/documents").select("topic", "seq").collect()
    recs = live.read_sink(spark, f"{out}/records").select("topic", "seq").collect()
    assert sorted(docs) == sorted(recs) == sorted(seq.select("topic", "seq").collect())


def test_replayed_batch_is_idempotent(spark, tiny_dir):
    routed = live_plans.stream_route(spark, tiny_dir)
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    live.ingest_batch(routed, 0, f"{root}/out", f"{root}/ck")
    once = sorted(live.read_sink(spark, f"{root}/out/records").collect())
    live.ingest_batch(routed, 0, f"{root}/out", f"{root}/ck")
    assert sorted(live.read_sink(spark, f"{root}/out/records").collect()) == once


def test_a_batch_reads_one_earlier_batch_of_counters(spark, tmp_path):
    """Made-up statuses in six files, one per batch; 'b' only has some in the second."""
    rows = [(i, dt.datetime(2024, 1, 1, 0, i), "b" if i == 3 else "a") for i in range(12)]
    for n in range(6):
        part = spark.createDataFrame(rows[2 * n:2 * n + 2], "status_id long, received_at timestamp, text string")
        routed = part.withColumn("topic", F.col("text")).withColumn("created_at", F.col("received_at"))
        for c in ("screen_name", "user_name", "user_location"):
            routed = routed.withColumn(c, F.lit("x"))
        live.ingest_batch(routed, n, f"{tmp_path}/out", f"{tmp_path}/ck")
    last = live.counters_before(spark, f"{tmp_path}/ck/counters", 6)
    assert sorted(map(tuple, last.collect())) == [("a", 11), ("b", 1)]
    assert len(last.inputFiles()) == len(live.counters_before(spark, f"{tmp_path}/ck/counters", 2).inputFiles()) == 1
    seq = live.read_sink(spark, f"{tmp_path}/out/sequence").where("topic = 'a'").orderBy("status_id").select("seq").collect()
    assert [r.seq for r in seq] == list(range(1, 12))


def test_stream_archive_exactly_once(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "index_docs")
    root = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    landing, arch, ck = f"{root}/landing", f"{root}/archive", f"{root}/ck"
    first, second, _ = _split_landing(spark, docs, "indexed_at", landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    live.run_stream_archive(spark, landing, "*.parquet", arch, ck)
    second.coalesce(1).write.mode("append").parquet(landing)
    live.run_stream_archive(spark, landing, "*.parquet", arch, ck)
    live.run_stream_archive(spark, landing, "*.parquet", arch, ck)
    got = archive.read_topic_archive(spark, arch)
    want = live_plans.write_archive(spark, tiny_dir)
    assert got.count() == docs.count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_posts_per_minute_across_batches(spark, tiny_dir):
    statuses = read_table(spark, tiny_dir, "status_stream")
    root = tempfile.mkdtemp(prefix="ppm-", dir="/tmp")
    landing = f"{root}/landing"
    first, second, _ = _split_landing(spark, statuses, "received_at", landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    live.run_posts_per_minute(spark, landing, "*.parquet", f"{root}/sink", f"{root}/ck")
    second.coalesce(1).write.mode("append").parquet(landing)
    live.run_posts_per_minute(spark, landing, "*.parquet", f"{root}/sink", f"{root}/ck")
    got = {r["minute"]: r["statuses"] for r in live.posts_per_minute(spark, f"{root}/sink").collect()}
    want = statuses.groupBy(F.date_trunc("minute", "created_at").alias("m")).agg(F.count_distinct("status_id").alias("n"))
    assert got == {r["m"]: r["n"] for r in want.collect()}


def test_write_archive_replaces_only_its_partitions(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="arch-", dir="/tmp") + "/a"
    docs = live_plans.parse_documents(spark, tiny_dir)
    archive.write_topic_archive(docs, root)
    archive.write_topic_archive(docs, root)
    assert archive.read_topic_archive(spark, root).count() == docs.count()
    archive.write_topic_archive(docs.where(F.col("topic") == "vantor"), root)
    assert archive.read_topic_archive(spark, root).count() == docs.count()
    assert os.path.isdir(root)


def test_scan_topic_days_prunes_partitions(spark, tiny_dir):
    import datetime as dt

    root = tempfile.mkdtemp(prefix="prune-", dir="/tmp") + "/a"
    archive.write_topic_archive(live_plans.parse_documents(spark, tiny_dir), root)
    df = archive.scan_topic_days(spark, root, "vantor", [dt.date(2024, 10, 29)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "vantor" in plan
    assert archive.scan_topic_days(spark, root, "vantor", []).count() == 0


def test_state_sentiment_across_batches(spark, tiny_dir):
    from postlens.plans import streams

    statuses = read_table(spark, tiny_dir, "status_stream")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    landing = f"{root}/landing"
    first, second, _ = _split_landing(spark, statuses, "received_at", landing)
    # Deliver one later half twice, as a redelivering listener would.
    first.coalesce(1).write.mode("append").parquet(landing)
    lookups = [read_table(spark, tiny_dir, t) for t in ("us_states", "us_cities", "lexicon")]
    live.run_state_sentiment(spark, landing, "*.parquet", f"{root}/out", f"{root}/ck", *lookups, ["vantor", "pellam"])
    second.coalesce(1).write.mode("append").parquet(landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    live.run_state_sentiment(spark, landing, "*.parquet", f"{root}/out", f"{root}/ck", *lookups, ["vantor", "pellam"])
    got = {r["parsed_location"]: (r["statuses"], round(r["vantor_sentiment"], 9))
           for r in live.state_sentiment_result(spark, f"{root}/out", ["vantor", "pellam"]).collect()}
    want = {r["parsed_location"]: (r["statuses"], round(r["vantor_sentiment"], 9))
            for r in streams.stream_state_sentiment(spark, tiny_dir).collect()}
    assert got == want


def test_status_archive_json_round_trip(spark, tiny_dir):
    """The JSON Lines archive reads with the declared schema; a malformed line fails the run."""
    import pytest

    raw = read_table(spark, tiny_dir, "raw_posts")
    root = tempfile.mkdtemp(prefix="jsonl-", dir="/tmp")
    raw.write.json(f"{root}/good")
    back = archive.read_status_archive(spark, f"{root}/good")
    assert back.schema == raw.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, raw.collect()))
    # A made-up truncated line stands in for a corrupted archive file.
    spark.createDataFrame([('{"id": 1, "full_text": "cut',)], "value string").write.text(f"{root}/bad")
    with pytest.raises(Exception):
        archive.read_status_archive(spark, f"{root}/bad").collect()


def test_publish_formats_decode_alike(spark, tiny_dir):
    from postlens.plans import streams

    got = {fmt: sorted(map(tuple, streams.stream_publish(spark, tiny_dir, fmt).collect()))
           for fmt in ("parquet", "json", "avro")}
    assert got["parquet"] == got["json"] == got["avro"] and got["avro"]


def test_numbering_at_a_million_rows(spark, tmp_path):
    # Made-up statuses; the text is outside the sort key and makes partitions differ in size.
    rows = spark.range(0, 1_000_000, 1, 16).select(
        F.when(F.col("id") % 10 < 3, "pellam").otherwise("vantor").alias("topic"), (F.hash("id") % 1000).alias("received_at"),
        F.col("id").alias("status_id"), F.repeat(F.lit("words "), (F.col("id") % 7).cast("int")).alias("text"))
    rows.write.parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        numbered = ordering.number_within(spark.read.parquet(f"{tmp_path}/rows"), "topic", ["received_at", "status_id"])
        found = numbered.groupBy("topic").agg(F.count("*"), F.count_distinct("seq"), F.min("seq"), F.max("seq")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found)) == [("pellam", 300_000, 300_000, 1, 300_000), ("vantor", 700_000, 700_000, 1, 700_000)]


def test_messages_are_written_in_order(spark, tiny_dir, tmp_path):
    live.ingest_batch(live_plans.stream_route(spark, tiny_dir), 0, f"{tmp_path}/out", f"{tmp_path}/ck")
    folders = [os.path.join(d, f) for d, _, files in os.walk(f"{tmp_path}/out/records") for f in sorted(files) if f.endswith(".parquet")]
    last = {}
    for path in folders:
        topic = os.path.dirname(path)
        for seq in pq.read_table(path, partitioning=None)["seq"].to_pylist():
            assert seq == last.get(topic, 0) + 1
            last[topic] = seq
    assert len(last) == 3


def test_deliveries_ten_days_late_count_once(spark, tmp_path):
    day = dt.datetime(2024, 10, 28, 12, 0)
    # Made-up statuses: one is delivered again ten days later, one arrives ten days after its time.
    columns = "status_id long, received_at timestamp, created_at timestamp, text string, screen_name string, user_name string, user_location string, lang string"
    row = lambda i, received, created: (i, received, created, "x", "s", "u", None, "en")
    batches = [[row(1, day, day), row(2, day, day)],
               [row(9, day + dt.timedelta(days=10), day + dt.timedelta(days=10))],
               [row(1, day + dt.timedelta(days=10), day), row(3, day + dt.timedelta(days=10), day + dt.timedelta(seconds=5))]]
    for rows in batches:
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        live.run_posts_per_minute(spark, f"{tmp_path}/in", "*.parquet", f"{tmp_path}/sink", f"{tmp_path}/ck")
    found = {r.minute: r.statuses for r in live.posts_per_minute(spark, f"{tmp_path}/sink").collect()}
    assert found == {day: 3, day + dt.timedelta(days=10): 1}


@pytest.fixture(scope="module")
def folder_tables(spark, tiny_dir, tmp_path_factory):
    """The smallest tables, each stored as a folder of three files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("status_stream", "index_docs", "us_states", "us_cities", "lexicon"):
        read_table(spark, tiny_dir, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    streams.live_ingest,
    streams.stream_archive,
    streams.stream_dual_sink,
    streams.stream_posts_per_minute,
    streams.stream_publish,
    streams.stream_sequence,
    streams.stream_state_sentiment,
    streams.stream_to_index,
    streams.stream_trending_hashtags,
])
def test_tables_stored_as_folders_stream_like_single_files(spark, tiny_dir, folder_tables, job):
    found, want = (sorted(map(repr, job(spark, d).collect())) for d in (folder_tables, tiny_dir))
    assert found == want and found
