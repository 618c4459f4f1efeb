"""Token ids in Parquet files that can be read selectively.

Each file holds a range of documents in ascending doc_id order: ``tokens`` is a
list column with dictionary encoding, the number columns are delta encoded, row
groups and pages are small, and the writer adds page indexes.  A reader that asks
for some columns or doc_ids therefore touches only their pages.  Every row knows
its file's number and its first token's position in the file, so positions in
the whole corpus need only one sum per file.
"""

from __future__ import annotations

import os
import string
import zlib
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm import hashing
from postlens.llm.batches import bound_batches
from postlens.llm.recent import held

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "file_no", "file_start", "n_tokens")},
}
COLUMNS = "doc_id long, file_no int, file_start long, n_tokens long, tokens array<int>"


_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_STOP = np.isin(np.arange(256), list(b".,;:!?"))


def _with_room(store: np.ndarray, size: int) -> np.ndarray:
    """The array, or a longer copy if it has fewer than ``size`` places."""
    return store if len(store) >= size else np.concatenate([store, np.zeros(max(len(store), size), store.dtype)])


class WordTokenizer:
    """Ids of whole texts from a tokenizer that ignores case and splits at blanks and between letters and punctuation.

    Such a tokenizer gives a text the ids of its parts in order.  The library
    encodes each part once; a task then puts texts together from the ids it
    remembers, by the parts' hashes.  After ``keep`` parts it starts anew.
    """

    def __init__(self, definition: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.begin, self.ids = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, "<i4")

    def _learn(self, hashes: list[int], parts: list[str]) -> None:
        found = [x.ids for x in self.library.encode_batch_fast(parts, add_special_tokens=False)]
        known = len(self.number)
        ends = self.begin[known] + np.cumsum([len(x) for x in found], dtype=np.int64)
        self.begin = _with_room(self.begin, known + 1 + len(found))
        self.ids = _with_room(self.ids, int(ends[-1]))
        self.ids[self.begin[known]:ends[-1]] = np.fromiter(chain.from_iterable(found), "<i4")
        self.begin[known + 1:known + 1 + len(found)] = ends
        self.number.update(zip(hashes, range(known, known + len(hashes))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts in order, and each text's first id (one extra at the end)."""
        cut = np.zeros(len(data), bool)
        cut[1:] = _LETTER[data[:-1]] & _STOP[data[1:]]
        start, end = hashing.spans(data, offsets, cut=cut)
        hashes, at, part = np.unique(hashing.span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.number) > self.keep:
            self._forget()
        hashes = hashes.tolist()
        number = np.fromiter(map(self.number.get, hashes, repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = np.arange(len(self.number), len(self.number) + len(new))
            text = data.tobytes()
            self._learn([hashes[k] for k in new], [text[start[at[k]]:end[at[k]]].decode() for k in new])
        number = number[part]
        length = self.begin[number + 1] - self.begin[number]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[number] - ends[:-1], length)]
        return ids, ends[np.searchsorted(start, offsets)]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, docs_per_file: int = 20_000) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` to each, and write the files.

    Null and empty texts have the end id only.  Null doc_ids come first, rows that
    share a doc_id stand next to each other.  An empty table gives an empty file.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("file_no", pa.int32()), ("file_start", pa.int64()),
                        ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))])

    def encode(batches):
        tokenizer, start = held(WordTokenizer, definition.value), 0
        for batch in batches:
            at = 0
            for _, data, offsets in hashing.slices(batch.column("text")):
                part = batch.slice(at, len(offsets) - 1)
                at += len(part)
                ids, first = tokenizer.encode(data, offsets)
                tokens = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("file_no"), pa.array(start + first[:-1]), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens, pa.int32()))], schema=schema)
                start += int(first[-1])

    files = max(1, -(-docs.count() // docs_per_file))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select("doc_id", F.spark_partition_id().alias("file_no"), "text")
    ordered.mapInArrow(encode, COLUMNS).write.options(**FILE_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the files with ``start``, the number of ids of all documents before each."""
    table = spark.read.schema(COLUMNS).parquet(folder)
    # One row per file, which is why it can be sorted in one place and sent to all tasks.
    files = table.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return table.join(F.broadcast(files), "file_no").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


def token_checksums(table: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the crc32 of each document's ids as little-endian unsigned 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def check(batches):
        for batch in batches:
            tokens = batch.column(3)
            values = tokens.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = tokens.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], schema=schema)

    return table.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
