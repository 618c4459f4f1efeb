"""BM25 keyword ranking of live statuses (Robertson and Zaragoza, 2009).

``score = sum over query terms of idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg))``
with ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))``, ``k1 = 1.2``, ``b = 0.75``,
rounded to 6 places; ties go to the smaller status id.  Tokens are the
lower-cased runs of Unicode letters, digits and underscores; query terms
are ORed.

A single query is scored with per-row expressions over the corpus (the
corpus statistics are a handful of scalars).  For a batch of queries the corpus
postings, restricted to the query vocabulary before any shuffle, are dealt
into parts of whole statuses.  Each part finds its own top ten per query and
skips texts that are too long to reach them, so a query matching most of the
corpus neither lands in one task nor has all its matches scored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import regex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import lower_word_tokens
from postlens.operators.lookup import BROADCAST_LIMIT, fits
from postlens.sources.tables import store_intermediate

K1 = 1.2
B = 0.75
TOP = 10
DIGITS = 6


def idf(n_docs: int, df: int) -> float:
    return math.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))


def term_weight(tf: Column, length: Column, avg_len: float) -> Column:
    return tf * (K1 + 1) / (tf + K1 * ((1 - B) + B * length / F.lit(avg_len)))


HIT_FIELDS = ["screen_name", "user_name", "text", "user_location", "created_at"]


def corpus(statuses: DataFrame, fields: list[str] = HIT_FIELDS) -> DataFrame:
    """One row per status with text: ``fields`` of its first delivery, plus tokens.

    Only the named fields travel through the de-duplicating shuffle.  It keeps its number
    of partitions: texts are small next to the work that follows on them.
    """
    keep = list(dict.fromkeys([*fields, "text"]))
    width = int(statuses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    delivered = statuses.where(F.col("text").isNotNull()).select("status_id", "received_at", *keep).repartition(width, "status_id")
    first = delivered.groupBy("status_id").agg(
        F.min_by(F.struct(*keep), F.struct("received_at", "text")).alias("_s"))
    return first.select("status_id", "_s.*").withColumn("tokens", lower_word_tokens(F.col("text")))


def query_terms(keyword: str | None) -> list[str]:
    """Distinct lower-cased tokens of a keyword, in first-appearance order."""
    if keyword is None:
        return []
    return list(dict.fromkeys(t.lower() for t in regex.findall(r"[\p{L}\p{N}_]+", keyword)))


def search(docs: DataFrame, keyword: str, top: int = TOP) -> DataFrame:
    """The ``top`` statuses for one keyword, with rank and score."""
    terms = query_terms(keyword)
    if not terms:
        return docs.select(F.lit(0).alias("rank"), "*", F.lit(0.0).alias("score")).where(F.lit(False))
    tfs = {t: F.size(F.filter("tokens", lambda x: x == F.lit(t))) for t in terms}
    stats = docs.agg(F.count(F.lit(1)).alias("N"), F.avg(F.size("tokens")).alias("avg"),
                     *[F.count_if(tf > 0).alias(f"n{i}") for i, tf in enumerate(tfs.values())]).first()
    n_docs, avg_len = stats["N"], stats["avg"]
    if not n_docs:
        return docs.select(F.lit(0).alias("rank"), "*", F.lit(0.0).alias("score")).where(F.lit(False))
    length = F.size("tokens")
    score = F.lit(0.0)
    hit = F.lit(False)
    for i, (t, tf) in enumerate(tfs.items()):
        score = score + F.lit(idf(n_docs, stats[f"n{i}"])) * term_weight(tf, length, avg_len)
        hit = hit | (tf > 0)
    scored = docs.where(hit).withColumn("score", F.round(score, DIGITS))
    top_rows = scored.orderBy(F.desc("score"), "status_id").limit(top)
    ranked = top_rows.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "status_id")).cast("int"))
    return ranked.drop("tokens")


# Most statuses and most distinct queries that one task compares.
PART_DOCS = 65_536
BATCH_QUERIES = 50_000
# Shares of a part's statuses, shortest texts first, that are scored one after the other.
STRIPS = (0, 1 / 64, 1 / 16, 1 / 4, 1)


def best_in_part(found: pd.DataFrame, asked: pd.DataFrame, top: int = TOP) -> pd.DataFrame:
    """(query, status_id, score): the ``top`` statuses of one part for each query.

    ``found`` has the weight ``w`` of each ``word`` in each status, ``asked`` the words
    (column ``asked``) of each ``query``.  Short texts weigh most and are scored first; a query is done when
    the highest weights of its words in the longer texts can't reach its scores so far.
    """
    found = found.sort_values(["len", "status_id"])
    ids, weight = found["status_id"].to_numpy(), found["w"].to_numpy()
    begins = np.append(True, ids[1:] != ids[:-1])[:len(ids)]
    doc, ids = np.cumsum(begins) - 1, ids[begins]
    edges = np.ceil(np.array(STRIPS) * len(ids)).astype(int)
    words, word = np.unique(found["word"].to_numpy(), return_inverse=True)
    n = len(STRIPS) - 1
    cell = word * n + np.searchsorted(edges[1:], doc, side="right")
    reach = np.zeros(len(words) * n)
    np.maximum.at(reach, cell, weight)
    reach = np.maximum.accumulate(reach.reshape(-1, n)[:, ::-1], axis=1)[:, ::-1]
    order = np.argsort(cell, kind="stable")
    doc, weight, begin = doc[order], weight[order], np.searchsorted(cell[order], np.arange(len(words) * n + 1))

    asked = asked[asked["asked"].isin(words)].sort_values(["query", "asked"])
    names, first = np.unique(asked["query"].to_numpy(), return_index=True)
    hits = []
    for terms in np.split(np.searchsorted(words, asked["asked"].to_numpy()), first[1:]) if len(names) else []:
        status, score, least = ids[:0], weight[:0], 0.0
        for k in range(n):
            # Scores are rounded, so what falls short by less than the last digit stays in.
            if reach[terms, k].sum() < least - 10 ** -DIGITS:
                break
            spans = [slice(begin[c], begin[c + 1]) for c in terms * n + k]
            sums = np.bincount(np.concatenate([doc[s] for s in spans]) - edges[k], np.concatenate([weight[s] for s in spans]))
            near = np.flatnonzero(sums >= max(least - 10 ** -DIGITS, np.finfo(float).tiny))
            status, score = np.append(status, ids[near + edges[k]]), np.append(score, sums[near])
            rounded = np.round(score, DIGITS)
            kept = np.lexsort((status, -rounded))[:top]
            status, score = status[kept], score[kept]
            least = rounded[kept[-1]] if len(kept) == top else 0.0
        hits.append((status, score))
    return pd.DataFrame({"query": np.repeat(names, [len(s) for s, _ in hits]),
                         "status_id": np.concatenate([ids[:0], *[s for s, _ in hits]]),
                         "score": np.concatenate([weight[:0], *[s for _, s in hits]])})


def batch_search(docs: DataFrame, requests: DataFrame, top: int = TOP, part_docs: int = PART_DOCS,
                 batch_queries: int = BATCH_QUERIES) -> DataFrame:
    """``request_id, rank, status_id, score`` for every request's keyword.

    Requests are reduced to their distinct term sets first (case, order,
    padding and repeats do not change a query), each distinct query is
    ranked once, and the rankings are joined back to the requests.
    """
    terms = F.array_sort(F.array_distinct(lower_word_tokens(F.col("keyword"))))
    req = requests.select("request_id", F.array_join(terms, " ").alias("query"), terms.alias("terms"))
    req = req.where(F.size("terms") > 0)
    queries = store_intermediate(req.select("query", "terms").distinct(), "queries")
    # Every query and every status also holds the empty word. Its postings count the
    # statuses and their words, so texts are read and split only once.
    with_empty = lambda tokens: F.explode(F.concat(tokens, F.array(F.lit("")))).alias("term")
    vocab = store_intermediate(queries.select(with_empty("terms")).distinct().select(
        "term", F.monotonically_increasing_id().alias("word")), "vocabulary")
    # Broadcast when proven small, so the postings of a very common term are never shuffled by term.
    small_vocab = fits(vocab, BROADCAST_LIMIT)
    vocab = F.broadcast(vocab) if small_vocab else vocab
    postings = store_intermediate(
        docs.select("status_id", F.size("tokens").alias("len"), with_empty("tokens"))
        .join(vocab, "term")
        .groupBy("status_id", "len", "word").agg(F.count(F.lit(1)).alias("tf")), "postings")
    counts = store_intermediate(
        postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("avg")).join(vocab, "word"), "words")
    stats = counts.where("term = ''").first()
    n_docs, avg_len = (stats["n"], stats["avg"]) if stats else (0, None)
    idf_col = F.log(1.0 + (F.lit(n_docs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    words = counts.where("term != ''").select("term", "word", idf_col.alias("idf"))
    words = F.broadcast(words) if small_vocab else words
    # Every part of the statuses meets every batch of the queries in one group.
    parts, batches = -(-n_docs // part_docs) or 1, -(-queries.count() // batch_queries) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = postings.join(words, "word").select(
        F.pmod(F.xxhash64("status_id"), F.lit(parts)).cast("int").alias("part"), every(batches).alias("batch"), "word", "status_id", "len",
        (F.col("idf") * term_weight(F.col("tf"), F.col("len"), avg_len or 1.0)).alias("w"))
    asked = queries.select("query", F.explode("terms").alias("term")).join(words, "term").select(
        every(parts).alias("part"), F.pmod(F.xxhash64("query"), F.lit(batches)).cast("int").alias("batch"), "query",
        F.col("word").alias("asked"))

    def best(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return best_in_part(found, asked, top)

    per_doc = (found.groupBy("part", "batch").cogroup(asked.groupBy("part", "batch"))
               .applyInPandas(best, "query string, status_id long, score double")
               .withColumn("score", F.round("score", DIGITS)))
    w = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("status_id"))
    ranked = per_doc.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return req.join(ranked, "query").select("request_id", "rank", "status_id", "score")
