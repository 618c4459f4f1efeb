"""Ranked lexical search: the documents that fit each of many query texts best, exactly.

Only the words of the queries are indexed.  Each task takes blocks of documents and
answers every query over a block before it reads the next one:

* short lists of documents are summed term by term into one accumulator list, which
  from then on is a single list with a known highest value;
* this list and the long ones are read document by document.  Lists whose highest values
  together can't reach the tenth-best score so far are only probed for documents that
  the other lists name, and a document is given up once the rest can't lift it enough.

Scores are integers, and a document is given up only if it is certain to stay below the
tenth-best score, so the result equals that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm import hashing
from postlens.llm.batches import bound_batches
from postlens.sources.tables import store_intermediate

#: Query words, repeated ones included once per query, that one pass over the texts answers.
TERMS = 200_000
#: Documents per block.
BLOCK = 8192
#: Lists with at most this share of a block's documents are short.
SHORT = 1 / 64

COUNTS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


@dataclass(frozen=True)
class Query:
    """The distinct words of a query, as numbers in its group's vocabulary, and how often it holds each."""

    item: int
    words: np.ndarray
    times: np.ndarray


def query_groups(items: DataFrame, most: int = TERMS) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """(sorted vocabulary of word hashes, queries) for groups of queries with about ``most`` words at the most."""
    def group(held):
        vocabulary = np.unique(np.concatenate([words for _, words, _ in held]))
        return vocabulary, [Query(item, np.searchsorted(vocabulary, words), times) for item, words, times in held]

    held, size = [], 0
    for row in items.toLocalIterator():
        parts = [hashing.words(data, offsets, hashing.ALNUM)[0] for _, data, offsets in hashing.slices(pa.array([row.text], pa.string()))]
        words, times = np.unique(np.concatenate(parts), return_counts=True)
        if held and size + len(words) > most:
            yield group(held)
            held, size = [], 0
        held.append((row.item_id, words, times))
        size += len(words)
    if held:
        yield group(held)


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, words, counts): each document's number of terms, its vocabulary words and how often it holds each.

    The last two are arrays of 32-bit integers as bytes.
    """
    def count(batches):
        for batch in batches:
            at = 0
            for _, data, offsets in hashing.slices(batch.column(1)):
                words, first = hashing.words(data, offsets, hashing.ALNUM)
                rows = np.arange(len(first))
                where = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[where] == words
                text = np.repeat(rows[:-1], np.diff(first))
                pairs, times = np.unique(text[known] * len(vocabulary) + where[known], return_counts=True)
                edges = np.searchsorted(pairs, rows * len(vocabulary))
                packed = lambda x: pa.array([x[a:b].astype("<i4").tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                ids = batch.column(0).slice(at, len(rows) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), packed(pairs % len(vocabulary)), packed(times)], schema=COUNTS)
                at += len(rows) - 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, from_arrow_schema(COUNTS))


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All integers of a column of packed arrays, and the length of each array."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), np.zeros(len(column), np.int64)
    return np.frombuffer(data, "<i4", (offsets[-1] - offsets[0]) // 4, offsets[0]).astype(np.int64), np.diff(offsets) // 4


@dataclass(frozen=True)
class Corpus:
    """Statistics over all documents: those with a term, their terms, and the documents holding each vocabulary word."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        n = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(n / (2 * df + 1))) for df in self.holding.tolist()], np.int64)

    def values(self, n: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What an occurrence count adds to a score per unit of weight, in documents of ``n`` terms."""
        length = 25 + 75 * n * self.documents // self.terms
        return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def corpus_statistics(counted: DataFrame, size: int) -> Corpus:
    """``Corpus`` of a table of term counts; every task sends at most one row per word."""
    def add(batches):
        holding, documents, terms = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            holding += np.bincount(_unpacked(batch.column(1))[0], minlength=size)
            n = batch.column(0).to_numpy()
            documents, terms = documents + int((n > 0).sum()), terms + int(n.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"word": np.append(held, [-1, -2]), "n": np.append(holding[held], [documents, terms])})

    rows = counted.select("n", "words").mapInArrow(add, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = dict(zip(rows["word"].tolist(), rows["n"].tolist()))
    return Corpus(total.get(-1, 0), total.get(-2, 0), np.array([total.get(w, 0) for w in range(size)], np.int64))


class Block:
    """The inverted lists of some documents."""

    def __init__(self, batches: list[pa.RecordBatch], corpus: Corpus):
        columns = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        self.ids, n = columns.column(0).to_numpy(), columns.column(1).to_numpy()
        word, held = _unpacked(columns.column(2))
        times, _ = _unpacked(columns.column(3))
        doc = np.repeat(np.arange(len(n)), held)
        order = np.argsort(word, kind="stable")
        self.docs, self.values = doc[order], corpus.values(n[doc], times)[order]
        self.first = np.searchsorted(word[order], np.arange(len(corpus.holding) + 1))
        filled = np.flatnonzero(np.diff(self.first))
        self.highest = np.zeros(len(corpus.holding), np.int64)
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.values, self.first[filled])

    def best(self, query: Query, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, and the exact scores of those that do."""
        weight = weights[query.words] * query.times
        first, last = self.first[query.words], self.first[query.words + 1]
        short = last - first <= SHORT * len(self.ids)
        scores = np.zeros(len(self.ids), np.int64)
        for a, b, w in zip(first[short].tolist(), last[short].tolist(), weight[short].tolist()):
            scores[self.docs[a:b]] += self.values[a:b] * w
        # The accumulators are one more list: None stands for it.
        lists = [(int(scores.max()), None)] + [
            (h * w, (a, b, w)) for a, b, w, h in zip(*(x[~short].tolist() for x in (first, last, weight, self.highest[query.words])))]
        lists.sort(key=lambda x: x[0])
        reach = np.cumsum([high for high, _ in lists])
        probed = int(np.searchsorted(reach, least, side="left"))
        if probed == len(lists):
            return self.ids[:0], scores[:0]
        named = np.zeros(len(self.ids), bool)
        summed = scores if any(span is None for _, span in lists[probed:]) else np.zeros_like(scores)
        if summed is scores:
            named |= scores > 0
        for _, span in lists[probed:]:
            if span:
                a, b, w = span
                summed[self.docs[a:b]] += self.values[a:b] * w
                named[self.docs[a:b]] = True
        found = np.flatnonzero(named)
        total = summed[found]
        for k in range(probed - 1, -1, -1):
            open_ = total + reach[k] >= least
            found, total = found[open_], total[open_]
            span = lists[k][1]
            if span is None:
                total = total + scores[found]
            else:
                a, b, w = span
                at = np.minimum(a + np.searchsorted(self.docs[a:b], found), b - 1)
                total = total + np.where(self.docs[at] == found, self.values[at] * w, 0)
        kept = total >= least
        return self.ids[found[kept]], total[kept]


def search(counted: DataFrame, corpus: Corpus, queries: list[Query], k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's ``k`` best documents for every query."""
    weights = corpus.weights()

    def blocks(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK:
                yield Block(held, corpus)
                held, size = [], 0
        if size:
            yield Block(held, corpus)

    def run(batches):
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for block in blocks(batches):
            for q, query in enumerate(queries):
                ids, scores = top[q]
                # Equal scores stay in: a smaller doc_id goes first.
                new = block.best(query, weights, int(scores[-1]) if len(scores) == k else 1)
                if len(new[0]):
                    ids, scores = np.concatenate([ids, new[0]]), np.concatenate([scores, new[1]])
                    order = np.lexsort([ids, -scores])[:k]
                    top[q] = ids[order], scores[order]
        for query, (ids, scores) in zip(queries, top):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query.item)), pa.array(ids), pa.array(scores)], schema=FOUND)

    return counted.mapInArrow(run, from_arrow_schema(FOUND))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each item's text, best first.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Terms are runs of letters
    and digits, non-ASCII characters included, with A-Z lower-cased.  A rare term weighs
    more, repetition adds less and less, and long documents count less.  Only scores above
    0 are listed, equal ones by doc_id.  Null and empty texts have no terms.  Rows without
    an id take no part; of repeated items the smallest text counts, while repeated
    documents are ranked one by one.  Queries are answered in groups, each with one pass
    over the texts.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.where("doc_id is not null")
    found = spark.createDataFrame([], from_arrow_schema(FOUND))
    one_each = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    for vocabulary, queries in query_groups(one_each):
        if len(vocabulary):
            counted = store_intermediate(term_counts(docs, vocabulary), "term_counts")
            corpus = corpus_statistics(counted, len(vocabulary))
            if corpus.documents:
                found = found.unionByName(search(counted, corpus, queries, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
