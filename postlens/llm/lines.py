"""Removal of passages that a document shares with an earlier one.

A passage may begin and end anywhere, also in the middle of a line.  Texts are read
as sequences of word hashes, and every ``min_words`` adjacent words make a run.  The
lowest hash of the shorter runs inside a run is its mark.  Equal runs have equal
marks, and neighbours mostly share one, so a text has few marks; runs whose mark no
other text has play no part.  Each of the other runs pairs the texts that hold it
with the first one only, so a run in n texts gives n - 1 pairs, and a shared passage
always gives one: it holds a run.

The common runs of a pair join into blocks, which are aligned with patience diff:
blocks that occur once on both sides anchor the alignment, and the gaps between them
are aligned in the same way.  Aligned blocks are deleted from the later document.
Texts stay in place unless the list of deleted words is too long to send to every
task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import hashing
from postlens.llm.batches import bound_batches
from postlens.llm.joins import beside_texts
from postlens.sources.tables import store_intermediate


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (sorted by the first value) in which the second values rise."""
    tails, at, back = [], [], []
    for k, (_, j) in enumerate(pairs):
        p = bisect_left(tails, j)
        back.append(at[p - 1] if p else -1)
        tails[p:p + 1], at[p:p + 1] = [j], [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Patience diff: index pairs of equal items, rising on both sides."""
    matched, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, i_end, j, j_end = open_.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        times_a, times_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        common = times_a.keys() & times_b.keys()
        once = {x for x in common if times_a[x] == times_b[x] == 1} or common
        where: dict = {}
        for k in range(j_end - 1, j - 1, -1):
            where[b[k]] = k
        anchors = []
        for k in range(i, i_end):
            if a[k] in once:
                anchors.append((k, where[a[k]]))
                once.discard(a[k])
        for k, m in _rising(anchors):
            open_.append((i, k, j, m))
            matched.append((k, m))
            i, j = k + 1, m + 1
        if anchors:
            open_.append((i, i_end, j, j_end))
    return sorted(matched)


def _runs(at: np.ndarray, key: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every ``min_words`` adjacent words; ``at`` has the words' places in their text."""
    size = min_words - 1
    start = np.flatnonzero(at[size:] - at[:max(len(at) - size, 0)] == size)
    return start, hashing.grams(key, min_words)[start]


def common_blocks(first: tuple[np.ndarray, np.ndarray], later: tuple[np.ndarray, np.ndarray], min_words: int) -> np.ndarray:
    """Spans (start, end) of the later document's words in common blocks of ``min_words`` words or more.

    Both sides are (places, hashes) of words.  Equal runs that go on in both documents
    form a block.  The blocks are aligned in the order that each document has them;
    those that moved are found by aligning what is left again.
    """
    (start_a, run_a), (start_b, run_b) = _runs(*first, min_words), _runs(*later, min_words)
    if not len(run_a) or not len(run_b):
        return np.zeros((0, 2), np.int64)
    order = np.argsort(run_a, kind="stable")
    held = order[np.minimum(np.searchsorted(run_a[order], run_b), len(order) - 1)]
    same = run_a[held] == run_b
    i, j = start_a[held[same]], start_b[same]
    begins = np.ones(len(i), bool)
    begins[1:] = (np.diff(i) != 1) | (np.diff(j) != 1)
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(i)) - 1
    in_first, in_later = np.argsort(i[begin], kind="stable").tolist(), list(range(len(begin)))
    cut = []
    while in_later:
        found = {in_later[k] for _, k in align(in_first, in_later)}
        cut += found
        in_first, in_later = ([b for b in side if b not in found] for side in (in_first, in_later))
    cut = np.sort(np.array(cut, np.int64))
    return np.stack([later[0][j[begin[cut]]], later[0][j[end[cut]] + min_words - 1] + 1], axis=1)


def _marks(words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, text, mark) of every run of a slice's words."""
    short = max(1, min_words // 2)
    mark = hashing.grams(words, short)
    done, size = 1, min_words - short + 1
    while done < size and len(mark):
        step = min(done, size - done)
        mark = np.minimum(mark[:-step], mark[step:])
        done += step
    start = np.arange(len(mark))
    text = np.searchsorted(first, start, side="right") - 1
    inside = start + min_words <= first[text + 1]
    return start[inside], text[inside], mark[inside].view(np.int64)


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in hashing.slices(texts):
        yield row, *hashing.words(data, offsets, hashing.EXACT)


def shared_marks(texts: DataFrame, min_words: int) -> DataFrame:
    """(variant, marks): for each text the marks of its runs that another text has too."""
    def find(batches):
        for batch in batches:
            for row, words, first in _slices(batch.column(1)):
                _, text, mark = _marks(words, first, min_words)
                new = np.ones(len(mark), bool)
                new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text[new] + row)), pa.array(mark[new])], ["variant", "mark"])

    marks = store_intermediate(texts.select("variant", "text").mapInArrow(find, "variant long, mark long"), "marks")
    held = marks.groupBy("mark").agg(F.min("variant").alias("a"), F.max("variant").alias("b")).where("a < b").select("mark")
    return marks.join(beside_texts(held, "held_marks"), "mark").groupBy("variant").agg(F.collect_set("mark").alias("marks"))


def shared_words(texts: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """(doc, step, key): the words of each text's runs with a shared mark.

    ``key`` has the hashes of the words, and ``step`` how far each is from the one before.
    """
    def find(batches):
        for batch in batches:
            marks = batch.column(2)
            for row, words, first in _slices(batch.column(1)):
                start, text, mark = _marks(words, first, min_words)
                edges = np.searchsorted(text, np.arange(len(first)))
                steps, keys = [], []
                for k in range(len(first) - 1):
                    a, b = edges[k], edges[k + 1]
                    begin = start[a:b][np.isin(mark[a:b], marks[row + k].values.to_numpy())] - first[k]
                    depth = np.zeros(first[k + 1] - first[k] + 1, np.int64)
                    depth[begin] += 1
                    np.subtract.at(depth, begin + min_words, 1)
                    at = np.flatnonzero(np.cumsum(depth) > 0)
                    steps.append(np.diff(at, prepend=0).astype(np.int32))
                    keys.append(words[first[k]:first[k + 1]][at].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(steps)), pa.array(steps, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))], ["variant", "step", "key"])

    marks = beside_texts(shared_marks(texts, min_words).join(firsts, "variant"), "shared_marks")
    # A copy of an earlier text needs no comparison: all of it is shared.
    found = (texts.join(marks, "variant").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("variant", "text", "marks")
             .mapInArrow(find, "variant long, step array<int>, key array<long>"))
    found = found.groupBy("variant").agg(F.first("step").alias("step"), F.first("key").alias("key"))
    return found.join(firsts, "variant").select(F.struct("first_id", "variant").alias("doc"), "step", "key")


def cut_words(texts: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """(variant, cut): spans of words to delete, for texts that repeat an earlier one's passage."""
    shared = store_intermediate(shared_words(texts, firsts, min_words), "shared_words")
    places = lambda step, key: (np.cumsum(step), key.view(np.uint64))

    @F.pandas_udf("array<long>")
    def run_keys(step: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_runs(*places(*x), min_words)[1]).view(np.int64) for x in zip(step, key)], dtype=object)

    @F.pandas_udf("array<long>")
    def blocks(first_step: pd.Series, first_key: pd.Series, step: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series([common_blocks(places(a, b), places(c, d), min_words).ravel() for a, b, c, d in zip(first_step, first_key, step, key)], dtype=object)

    held = shared.select("doc", F.explode(run_keys("step", "key")).alias("run"))
    first = held.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("run", "first")
    pairs = beside_texts(held.join(beside_texts(first, "first_holders"), "run").where("first < doc").select("doc", "first").distinct(), "pairs")
    found = (shared.join(pairs, "doc")
             .join(shared.select(F.col("doc").alias("first"), F.col("step").alias("first_step"), F.col("key").alias("first_key")), "first")
             .select("doc.variant", blocks("first_step", "first_key", "step", "key").alias("cut")))
    return found.groupBy("variant").agg(F.flatten(F.collect_list("cut")).alias("cut"))


def without_words(text: str, cut: np.ndarray | None, min_words: int) -> tuple[str, int]:
    """``text`` without the words in the spans of ``cut``, and how many lines lost words; null cuts all of a text with ``min_words`` words.

    Lines that lose all their words go as a whole.
    """
    data = text.encode("utf-8", "surrogatepass")
    start, end = hashing.spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]), hashing.EXACT)
    gone = np.zeros(len(start), bool)
    if cut is not None:
        for a, b in cut.reshape(-1, 2):
            gone[a:b] = True
    elif len(start) >= min_words:
        gone[:] = True
    if not gone.any():
        return text, 0
    lines, begin, word, changed = [], 0, 0, 0
    for line in data.split(b"\n"):
        stop = begin + len(line)
        last = int(np.searchsorted(start, stop))
        lost = gone[word:last]
        if lost.any():
            changed += 1
            kept = np.flatnonzero(~lost) + word
            parts = np.split(kept, np.flatnonzero(np.diff(kept) > 1) + 1) if len(kept) else []
            # White space before the first and after the last word stays with the word.
            line = b" ".join(data[begin if p[0] == word else start[p[0]]:stop if p[-1] == last - 1 else end[p[-1]]] for p in parts)
        if not lost.all() or not len(lost):
            lines.append(line)
        begin, word = stop + 1, last
    return b"\n".join(lines).decode("utf-8", "surrogatepass"), changed


def remove_shared_passages(docs: DataFrame, min_words: int = 40, out: str = "cut_lines") -> DataFrame:
    """``docs`` with shared passages deleted from all documents but the first that holds them.

    Returns all rows and columns; ``text`` is replaced, and the column named
    ``out`` (int) counts the lines that lost words.  Documents are ordered by doc_id,
    then by a hash of their text.  Words are what stands between white space, and
    are compared exactly; line ends and blank lines never break a passage.  A passage
    repeated only inside one document stays, as do equal rows with one doc_id.  An
    exact copy ends as an empty text if it has ``min_words`` words; null and empty
    texts stay as they are.
    """
    bound_batches(docs.sparkSession)
    texts = docs.where("text != ''").select("doc_id", "text", F.xxhash64("text").alias("variant"))
    ids = F.struct("doc_id")
    firsts = store_intermediate(texts.groupBy("variant").agg(F.min(ids).alias("a"), F.max(ids).alias("b"))
                                .select("variant", F.col("a.doc_id").alias("first_id"), (F.col("a") < F.col("b")).alias("copied")), "firsts")
    cuts = cut_words(texts, firsts.select("variant", "first_id"), min_words)
    cuts = firsts.join(cuts, "variant", "left").where("copied or cut is not null")
    cuts = beside_texts(cuts.select(F.col("variant").alias("_variant"), F.col("first_id").alias("_first"), F.col("cut").alias("_deleted")), "cuts")

    @F.pandas_udf("text string, lines int")
    def shorten(text: pd.Series, cut: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else without_words(t, c, min_words) for t, c in zip(text, cut)], columns=["text", "lines"])

    joined = docs.join(cuts, F.xxhash64("text") == F.col("_variant"), "left")
    copy = ~F.col("doc_id").eqNullSafe(F.col("_first"))
    changes = F.col("_variant").isNotNull() & (copy | F.col("_deleted").isNotNull())
    joined = joined.withColumn("_short", shorten(F.when(changes, F.col("text")), F.when(~copy, F.col("_deleted"))))
    return (joined.withColumn(out, F.coalesce("_short.lines", F.lit(0))).withColumn("text", F.coalesce("_short.text", "text"))
            .drop("_variant", "_first", "_deleted", "_short"))
