"""Threads, cascades, influence, segments, merged statuses and trending hashtags against plain Python."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from postlens.functions.text import hashtags
from postlens.plans import enrichment, network, streams
from postlens.sources import archive

COLUMNS = ["id", "user", "created_at", "full_text", "retweet_count", "favorite_count", "in_reply_to_status_id", "retweeted_status"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, pq.read_table(f"{folder}/raw_posts.parquet", columns=COLUMNS).to_pylist()


def _time(text):
    try:
        return dt.datetime.strptime(text or "", "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _reposted(row, *path):
    try:
        value = json.loads(row["retweeted_status"] or "null")
    except ValueError:
        return None
    for p in path:
        value = value.get(p) if isinstance(value, dict) else None
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def test_reply_threads(spark, tables):
    folder, rows = tables
    near = defaultdict(set)
    for r in rows:
        if r["in_reply_to_status_id"] is not None:
            near[r["id"]].add(r["in_reply_to_status_id"])
            near[r["in_reply_to_status_id"]].add(r["id"])
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["id"]].append(r)
    want, done = set(), set()
    for node in sorted(near):
        if node in done:
            continue
        thread, open_ = {node}, [node]
        while open_:
            for other in near[open_.pop()] - thread:
                thread.add(other)
                open_.append(other)
        done |= thread
        held = [r for n in thread for r in by_id.get(n, [])]
        times = [t for t in (_time(r["created_at"]) for r in held) if t]
        authors = {r["user"]["id"] for r in held if r["user"]} - {None}
        want.add((node, len(thread), sum(n not in by_id for n in thread), len(authors), min(times, default=None), max(times, default=None)))
    assert {tuple(r) for r in network.reply_threads(spark, folder).collect()} == want


def test_repost_cascades(spark, tables):
    folder, rows = tables
    times, reach = defaultdict(dict), defaultdict(dict)
    for r in rows:
        original = _reposted(r, "id")
        if original is None:
            continue
        time, user = _time(r["created_at"]), r["user"] or {}
        known = times[original].setdefault(r["id"], time)
        if time and (known is None or time < known):
            times[original][r["id"]] = time
        if user.get("id") is not None:
            reach[original][user["id"]] = max(reach[original].get(user["id"], 0), user["followers_count"] or 0)
    want = set()
    for original, made in times.items():
        t = sorted(x for x in made.values() if x)
        half = int((t[math.ceil(len(t) / 2) - 1] - t[0]).total_seconds()) if t else None
        want.add((original, len(made), len(reach[original]), sum(reach[original].values()), t[0] if t else None, t[-1] if t else None, half))
    assert {tuple(r) for r in network.repost_cascades(spark, folder).collect()} == want


def test_repost_influence(spark, tables):
    folder, rows = tables
    pairs = {(r["user"]["id"], _reposted(r, "user", "id"), r["id"]) for r in rows}
    nodes = sorted({x for a, b, _ in pairs for x in (a, b) if x is not None})
    at = {x: i for i, x in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, _ in pairs:
        if a is not None and b is not None and a != b:
            w[at[a], at[b]] += 1
    total = w.sum(1, keepdims=True)
    passed = np.where(total > 0, w / np.maximum(total, 1), 1 / len(nodes))
    score = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed.T, np.full(len(nodes), 0.15 / len(nodes)))
    found = {r.user_id: r for r in network.repost_influence(spark, folder).collect()}
    assert set(found) == set(nodes)
    for x, i in at.items():
        assert found[x].reposts == w[:, i].sum()
        assert abs(found[x].score - score[i]) <= 1e-3 * score[i]


def test_account_segments(spark, tables):
    folder, _ = tables
    points = {r.user_id: r.features for r in network.account_points(network._raw(spark, folder)).collect()}
    rows = network.account_segments(spark, folder).collect()
    assert len(rows) == len(points) and {r.segment for r in rows} == set(range(8))
    x, segment = np.array([points[r.user_id] for r in rows]), np.array([r.segment for r in rows])
    centres = np.array([x[segment == s].mean(0) for s in range(8)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    own = distance[np.arange(len(x)), segment]
    assert (own <= distance.min(1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.7 * ((x - x.mean(0)) ** 2).sum()


def test_merged_statuses_hold_the_newest_counts(spark, tables, tmp_path):
    folder, rows = tables
    low = lambda v: -1 if v is None else v
    newest = {}
    for r in rows:
        newest[r["id"]] = max(newest.get(r["id"], (-1, -1)), (low(r["retweet_count"]), low(r["favorite_count"])))
    merged = enrichment.refresh_archive(spark, folder)
    assert merged.columns == ["id", "user_id", "created_at", "content", "retweet_count", "favorite_count"]
    found = merged.collect()
    assert len(found) == len(newest)
    assert {r.id: (low(r.retweet_count), low(r.favorite_count)) for r in found} == newest
    versions = {(r["id"], r["user"]["id"], r["created_at"], r["full_text"], r["retweet_count"], r["favorite_count"]) for r in rows}
    assert {tuple(r) for r in found} <= versions
    # A batch merged again, and an older version that arrives last, change nothing.
    raw = network._raw(spark, folder)
    for batch in (raw, raw.where("retweet_count < 100")):
        archive.merge_statuses(batch, f"{tmp_path}/t")
    again = archive.read_merged_statuses(spark, f"{tmp_path}/t").drop("id_range")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found}


def test_trending_hashtags(spark, tables):
    folder, _ = tables
    statuses = spark.read.parquet(f"{folder}/status_stream.parquet")
    held = defaultdict(set)
    for r in statuses.select("status_id", "created_at", hashtags("text").alias("tags")).collect():
        for tag in r.tags or []:
            held[r.created_at.replace(minute=0, second=0, microsecond=0), tag.lower()].add(r.status_id)
    hours = defaultdict(list)
    for (hour, tag), ids in held.items():
        hours[hour].append((len(held.get((hour - dt.timedelta(hours=1), tag), ())) - len(ids), -len(ids), tag.encode()))
    want = {(hour, tag.decode(), -n, -growth, rank) for hour, tags in hours.items()
            for rank, (growth, n, tag) in enumerate(sorted(tags), 1)}
    assert {tuple(r) for r in streams.stream_trending_hashtags(spark, folder).collect()} == want


def test_documents_without_escaping_are_recovered(spark):
    # Made-up documents with quotes, backslashes and field names inside their values.
    values = [("ann", "plain", "Ohio", "D"), ("ann", 'say "hi"', "null", "D"), ("b", "a\\b", "x", "D"), ("b", "a\\/b", "", "D"),
              ("c", "two\nlines", "x", "D"), ("c", 'x","location":"y', "z", "D"), ("d", "it's", "", "D"), ("d", 'a"} {"b":"', "", "D"), ("", "", "", "")]
    docs = ['{"username":"%s","content":"%s","location":"%s","date":"%s"}' % v for v in values]
    found = archive.recover_documents(spark.createDataFrame([(d,) for d in [*docs, "no document", None]], "doc string")).collect()
    assert [tuple(r)[1:5] for r in found] == [*values, (None,) * 4, (None,) * 4]
    assert [r.intact for r in found] == [True, False, False, False, False, False, True, False, True, False, False]
