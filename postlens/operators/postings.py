"""A stored search index: later searches read a few words' postings and no text.

Statuses with the same number of tokens form blocks of about ``BLOCK_DOCS``.  A row of
the index holds one word's occurrences in one block, and how often the word stands in
a status there at most.  As all statuses of a block are equally long, this gives the
highest score that a block can reach for a query.  A search first scores the most
promising blocks, and then only those that can beat the scores found there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.search import DIGITS, TOP, idf, query_terms, term_weight

BLOCK_DOCS = 32
# Blocks that are scored first.
FIRST_BLOCKS = 8


def write_index(docs: DataFrame, path: str) -> None:
    """Index statuses (status_id, tokens) under ``path``.

    Rows are sorted by word, so a search reads only the row groups of its words; a
    very common word is spread over many files.
    """
    sized = docs.select("status_id", "tokens", F.size("tokens").alias("len"))
    lengths = sized.groupBy("len").agg(F.count(F.lit(1)).alias("docs"))
    parts = F.ceil(F.col("docs") / BLOCK_DOCS)
    blocks = sized.join(lengths, "len").withColumn("part", F.pmod(F.xxhash64("status_id"), parts))
    found = (blocks.select("len", "part", "status_id", F.explode("tokens").alias("term"))
             .groupBy("term", "len", "part", "status_id").agg(F.count(F.lit(1)).alias("tf"))
             .groupBy("term", "len", "part").agg(F.max("tf").alias("most"), F.count(F.lit(1)).alias("docs"),
                                                 F.collect_list(F.struct("status_id", "tf")).alias("found")))
    found.repartitionByRange("term", "len", "part").sortWithinPartitions("term", "len", "part").write.parquet(f"{path}/postings")
    lengths.write.parquet(f"{path}/lengths")


def _weighed(weights: dict[str, float], tf: str, mean: float) -> Column:
    idfs = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return idfs[F.col("term")] * term_weight(F.col(tf), F.col("len"), mean)


def _scores(rows: DataFrame, weights: dict[str, float], mean: float) -> DataFrame:
    each = rows.select("term", "len", F.inline("found"))
    return each.groupBy("status_id").agg(F.round(F.sum(_weighed(weights, "tf", mean)), DIGITS).alias("score"))


def open_postings(spark: SparkSession, path: str, keyword: str, top: int = TOP) -> tuple[DataFrame, dict[str, float], float]:
    """The postings that can matter for a keyword's ``top`` statuses, the weights of its words, and the mean length."""
    size = spark.read.parquet(f"{path}/lengths").agg(F.sum("docs").alias("n"), F.sum(F.col("docs") * F.col("len")).alias("tokens")).first()
    rows = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(query_terms(keyword)))
    counts = {r["term"]: r["n"] for r in rows.groupBy("term").agg(F.sum("docs").alias("n")).collect()}
    if not counts:
        return rows, {}, 1.0
    weights, mean = {t: idf(size["n"], n) for t, n in counts.items()}, size["tokens"] / size["n"]
    reach = rows.groupBy("len", "part").agg(F.sum(_weighed(weights, "most", mean)).alias("reach"))
    first = reach.orderBy(F.desc("reach"), "len", "part").limit(FIRST_BLOCKS)
    best = _scores(rows.join(F.broadcast(first), ["len", "part"]), weights, mean).orderBy(F.desc("score")).limit(top).collect()
    # Scores are rounded, so a block that falls short by less than the last digit stays in.
    least = best[-1]["score"] - 10 ** -DIGITS if len(best) == top else 0.0
    return rows.join(reach.where(F.col("reach") >= least), ["len", "part"]), weights, mean


def search_index(spark: SparkSession, path: str, keyword: str, top: int = TOP) -> DataFrame:
    """(rank, status_id, score): the ``top`` statuses for a keyword, equal to a search of all texts."""
    rows, weights, mean = open_postings(spark, path, keyword, top)
    if not weights:
        return spark.createDataFrame([], "rank int, status_id long, score double")
    best = _scores(rows, weights, mean).orderBy(F.desc("score"), "status_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "status_id"))
    return best.select(rank.alias("rank"), "status_id", "score")
