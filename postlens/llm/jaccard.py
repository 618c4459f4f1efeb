"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is a T-occurrence search: two texts that are similar enough share at
least T shingles, so they also share some of their rarest ones.

1. One pass counts shingles in a fixed number of hash buckets.  The counts rank
   every text's shingles from rare to frequent; any ranking gives right
   results, a good one keeps the lists short.  Shingles whose lists turn out long
   are put last, and the rarest are chosen again.
2. Every distinct shingle set posts its rarest shingles.  Short inverted lists
   are merged by counting how often two sets meet in them.  A list longer than
   ``long_list`` isn't expanded into pairs: each of its sets meets the list's
   first one, which keeps them in the same group.
3. Sets that met form groups, and the search runs inside each group: a set's
   short lists are merged by counting, and the candidates left are probed in
   its long lists by binary search (DivideSkip), until T is reached or out of
   reach.  Large groups are cut into blocks that all meet each other, so no
   task holds more than ``block_shingles`` shingles a side.

Equal sets are one set from the start; no step emits all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import hashing
from postlens.llm.batches import bound_batches
from postlens.llm.joins import beside_texts
from postlens.operators.graph import connected_components, remove
from postlens.session import job_dir
from postlens.sources.tables import store, store_intermediate

BUCKET_BITS = 18
#: Short lists in which two sets must meet (fewer for sets that share fewer shingles).
SHARED = 3
#: Most shingles that are known by themselves to be common, besides the counts of the buckets.
COMMON = 500_000


def needed(size: np.ndarray | int, percent: int):
    """The fewest shingles that a set of ``size`` shares with any set at ``percent`` or more."""
    return -(-size * percent // 100)


def overlap_needed(a, b, percent: int):
    """The fewest common shingles of sets of sizes ``a`` and ``b`` at ``percent`` or more."""
    return -(-percent * (a + b) // (100 + percent))


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, data, offsets in hashing.slices(texts):
        yield from hashing.shingles(*hashing.words(data, offsets), words)


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many (text, shingle) pairs fall in each hash bucket, over all texts; its size is fixed."""
    part = 1 << 12

    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in hashing.slices(batch.column(0)):
                found = hashing.shingles(*hashing.words(data, offsets), words)
                total += np.bincount(_bucket(np.concatenate(found)), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"part": list(range(len(total) // part)), "n": list(total.reshape(-1, part))},
                                         schema=pa.schema([("part", pa.int32()), ("n", pa.list_(pa.int64()))]))

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": pdf["part"][:1], "n": [np.sum(np.stack(list(pdf["n"])), axis=0)]})

    parts = docs.select("text").mapInArrow(count, "part int, n array<long>").groupBy("part").applyInPandas(add, "part int, n array<long>")
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in parts.collect():
        total[row["part"] * part:(row["part"] + 1) * part] = row["n"]
    return total


def shingle_profile(docs: DataFrame, words: int, percent: int, frequencies, common) -> DataFrame:
    """Per row of (doc_id, text): its set's size, fingerprint and rarest shingles, rarest first.

    The sorted shingles of ``common`` come after all others.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("rare", pa.list_(pa.int64()))])

    def profile(batches):
        frequency, last = frequencies.value, common.value
        for batch in batches:
            size, ids, rare = [], [], []
            for s in _sets(batch.column(1), words):
                n = len(s)
                times = frequency[_bucket(s)]
                if len(last):
                    known = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s
                    times = np.where(known, np.iinfo(np.int64).max, times)
                order = np.argsort(times, kind="stable")
                size.append(n)
                ids.append(hashing.fingerprint(s))
                rare.append(s[order[:n - needed(n, percent) + SHARED]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(rare, pa.list_(pa.int64()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_id long, rare array<long>")


def rare_shingles(docs: DataFrame, words: int, percent: int, frequencies, long_list: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The profile of ``docs``, its distinct sets, and the lists (shingle, length, leader) of rare shingles in several sets.

    In a large table many shingles share a bucket, so that common ones may pass for
    rare.  Their lists show them; they are then put last, and the rarest are chosen
    again, as long as this halves what stands in long lists.  Links don't depend on
    the order, as long as it is the same for all texts.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "shingles")
    common, before, turn = np.zeros(0, np.uint64), None, 0
    while True:
        profile = store(shingle_profile(docs, words, percent, frequencies, spark.sparkContext.broadcast(common)), f"{folder}/{turn}")
        if turn:
            remove(spark, f"{folder}/{turn - 1}")
        sets = profile.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("doc"), F.max("n_shingles").alias("n"), F.first("rare").alias("rare"))
        lists = store_intermediate(sets.select("doc", F.explode("rare").alias("shingle")).groupBy("shingle").agg(
            F.count("*").alias("length"), F.min("doc").alias("leader")).where("length > 1"), "lists")
        lengths = sorted(map(tuple, lists.where(F.col("length") > long_list // 4).groupBy("length").count().collect()), reverse=True)
        crowded = sum(length * count for length, count in lengths if length > long_list)
        if 100 * crowded <= profile.count() or before is not None and 2 * crowded > before:
            return profile, sets, lists
        total = np.cumsum([count for _, count in lengths])
        fitting = int(np.searchsorted(total, COMMON, side="right"))
        if not fitting:
            return profile, sets, lists
        found = lists.where(F.col("length") >= lengths[fitting - 1][0]).select("shingle").toPandas()["shingle"]
        common = np.union1d(common, found.to_numpy(np.int64).view(np.uint64))
        before, turn = crowded, turn + 1


def search_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """DivideSkip search among the given sets: the root of each one's component.

    Every set queries the lists of all others; a candidate that is already in
    the query's component is left out, because one link more changes nothing.
    """
    count = len(sets)
    root = np.arange(count)
    size = np.array([len(s) for s in sets], np.int64)
    if count < 2 or not size.sum():
        return root
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    token, length = rank[token], np.sort(times, kind="stable")
    begin = np.concatenate([[0], np.cumsum(length)])
    holder = np.repeat(np.arange(count), size)[np.argsort(token, kind="stable")]
    ends = np.cumsum(size)
    tokens = [np.sort(token[e - n:e]) for e, n in zip(ends, size)]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(count):
        n = int(size[i])
        least = needed(n, percent)
        shared = min(SHARED, least)
        short, long = tokens[i][:n - least + shared], tokens[i][n - least + shared:]
        short = short[length[short] > 1]
        if not len(short):
            continue
        merged = np.bincount(np.concatenate([holder[begin[t]:begin[t + 1]] for t in short]), minlength=count)
        near = np.flatnonzero(merged >= np.minimum(shared, np.maximum(1, needed(size, percent))))
        near = near[(near > i) & (100 * np.minimum(size[near], n) >= percent * np.maximum(size[near], n))]
        mine = top(i)
        for j in near.tolist():
            other = top(j)
            if other == mine:
                continue
            missing = overlap_needed(n, int(size[j]), percent) - int(merged[j])
            if missing > 0:
                if missing > len(long):
                    continue
                at = np.searchsorted(tokens[j], long)
                at[at == len(tokens[j])] = 0
                if np.count_nonzero(tokens[j][at] == long) < missing:
                    continue
            low, high = min(mine, other), max(mine, other)
            root[high] = low
            mine = low
    return np.array([top(i) for i in range(count)])


def _met(posts: DataFrame, lists: DataFrame, percent: int, long_list: int) -> DataFrame:
    """Pairs (a, b) of sets that meet often enough in short lists, or once in a long one."""
    posts = store_intermediate(posts.join(lists, "shingle"), "postings")
    short = posts.where(F.col("length") <= long_list).select("shingle", "doc", "n")
    other = short.select("shingle", F.col("doc").alias("doc2"), F.col("n").alias("n2"))
    size = F.greatest("n", "n2")
    fewest = F.greatest(F.lit(1), F.least(F.lit(SHARED), F.ceil(F.least("n", "n2") * percent / 100)))
    pairs = (short.join(other, "shingle")
             .where((F.col("doc") < F.col("doc2")) & (100 * F.least("n", "n2") >= percent * size))
             .groupBy("doc", "doc2", fewest.alias("fewest")).agg(F.count("*").alias("met")).where("met >= fewest"))
    stars = posts.where((F.col("length") > long_list) & (F.col("doc") != F.col("leader")))
    return pairs.select(F.col("doc").alias("a"), F.col("doc2").alias("b")).union(stars.select("doc", "leader").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, long_list: int = 64,
                    block_shingles: int = 2_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest doc_id reachable over links, the own one included.  Words stand
    between ASCII white space, A-Z counts as a-z.

    A text with fewer words is one shingle.  Null, empty and blank texts have no
    shingles and no links.  Equal texts are linked; rows that share a doc_id
    count as one document.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(docs, words))
    profile, sets, lists = rare_shingles(docs, words, percent, frequencies, long_list)
    posts = sets.select("doc", "n", F.explode("rare").alias("shingle"))
    groups = connected_components(_met(posts, lists, percent, long_list)).withColumnRenamed("component", "group")

    size = profile.where("n_shingles > 0").groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n"))
    members = store_intermediate(groups.join(size, "node"), "members")
    total = members.agg(F.sum("n")).first()[0] or 0
    packs = total // block_shingles * 4 + 1
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    members = (members.join(blocks, "group")
               .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (F.col("blocks") == 1) | (k != F.col("own")))
    members = members.withColumn("met", F.explode(others)).select(
        "node", F.when(F.col("blocks") > 1, F.col("group")).alias("large"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs))).alias("pack"),
        F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))

    members = beside_texts(members, "placed_members")

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        root = search_links(list(_sets(pa.array(pdf["text"], pa.large_string()), words)), percent)
        node = pdf["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[root]})[root != np.arange(len(root))]

    links = (docs.join(members, docs["doc_id"] == members["node"]).select("node", "text", "large", "pack", "i", "j")
             .groupBy("large", "pack", "i", "j").applyInPandas(search, "a long, b long"))
    found = connected_components(links)
    first = sets.select("set_id", F.col("doc").alias("node"))
    first = first.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return (profile.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
