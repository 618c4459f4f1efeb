"""Graphs given as link tables: connected components and link scores.

Nothing gathers a node's neighbours in one task: every pass is made of joins and
aggregates with partial aggregation, so a node with a third of all links is split
like any skewed join key.  Each pass is written to the shared job folder: a lost
executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import job_dir
from postlens.sources.tables import store, store_intermediate

DAMPING = 0.85
# Largest relative change of a node's score that later passes may still make.
TOLERANCE = 2e-4
# Steps along the links between two stored tables.
PASSES = 5


def remove(spark, path: str) -> None:
    """Delete a folder that this run wrote."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "next")
    least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
    return (both.join(least, "node").where("next > node")
            .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())


def _smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    return (joined.select("high", F.col("least").alias("low"))
            .union(joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another one.

    ``component`` is the smallest node reachable.  Links to oneself, repeated
    links and nulls have no effect; an empty table gives an empty result.

    Every pass points each node's neighbours at the smallest node it sees, first
    for the larger neighbours, then for the smaller ones, until only stars remain.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")
    state = lambda t: t.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    table = store(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{folder}/0")
    before, turn = state(table), 0
    while before[0]:
        turn += 1
        table = store(_smaller(_larger(table)), f"{folder}/{turn}")
        remove(spark, f"{folder}/{turn - 1}")
        after = state(table)
        if after == before:
            break
        before = after
    roots = table.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return table.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def link_scores(nodes: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(node, score) for every row of ``nodes`` (node): a link from a high-scoring node weighs more.

    ``links`` are (source, target, weight) between different nodes, one row a pair.
    A node passes ``damping`` of its score on, by weight; nodes without links of
    their own pass it to all nodes alike, and so goes the rest.  Scores sum to 1.

    What goes to all nodes alike scales every score by one factor, so it is left
    out and the scores are divided by their sum at the end.  ``PASSES`` steps along
    the links make one stored table, until they hardly change a score.
    """
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = store_intermediate(links.join(total, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("share")), "shares")
    start = store_intermediate(nodes.select("node", F.lit(1.0).alias("score")), "scores")
    scores, left = start, damping ** PASSES
    while True:
        after = scores
        for _ in range(PASSES):
            passed = shares.join(after.withColumnRenamed("node", "source"), "source").select("target", F.col("share") * F.col("score"))
            after = start.union(passed).groupBy("node").agg(F.sum("score").alias("score"))
        after = store_intermediate(after, "scores")
        change = after.join(scores.withColumnRenamed("score", "before"), "node").agg(F.max(1 - F.col("before") / F.col("score"))).first()[0]
        scores = after
        if (change or 0.0) * left / (1 - left) <= TOLERANCE:
            break
    whole = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(whole)).alias("score"))
