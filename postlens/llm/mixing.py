"""Mixing sources to target weights, with better documents more likely in the last, partial pass.

Every source gets a share of the words to take.  It gives all its documents as
often as the share holds the whole source; what is left is filled by weighted
sampling without replacement (Efraimidis-Spirakis): every document draws an
exponential key, divided by its quality weight, and the smallest keys win until
their running sum of words reaches the budget.

Only ids, sizes and keys move between tasks.  A source's running sum is cut into
key ranges of about equal row counts: their totals give each range its start, so
a source with a third of all rows is never sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.tables import store_intermediate

WORD = r"[^\x20\x09-\x0D]+"
#: Quality weights are whole tenths, from 0.1 to 1.
GRADES = range(1, 11)


def text_quality(text: Column) -> Column:
    """1 for plain prose, less with the share of characters that are neither letters, blanks nor common punctuation."""
    odd = F.regexp_count(text, F.lit(r"""[^\p{L}\s.,;:!?'"()-]"""))
    return F.coalesce(1 - 2 * odd / F.greatest(F.length(text), F.lit(1)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], epochs: float, most: float) -> DataFrame:
    """Words to take from each source of (source, source_size, ...).

    Sources get ``weights`` in code point order, null last, repeating, and share
    ``epochs`` times all words.  None gives more than ``most`` times its size;
    what is above goes to the others by weight until none is above.  The table
    has one row per source, which is why its windows need no partitions.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("_weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("_most", F.col("source_size") * F.lit(float(most)))
    # In the order in which sources fill up: the level that the sources from here on would share.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    full = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = F.sum("source_size").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = ranked.withColumn("_level", (whole * F.lit(float(epochs)) - full) / rest)
    level = F.max(F.when(F.col("_most") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(
        Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least(F.col("_most"), level * F.col("_weight")), F.col("_most"))
    return ranked.withColumn("target", target).drop("_weight", "_most", "_level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: float = 1.5, most: float = 2.0,
                seed: int = 7, range_rows: int = 5_000) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    ``size`` counts a text's words, ``taken`` those that the mix takes, repeats
    counted; the last document of a source's partial pass is taken in part, so
    that each source gives its target to the word.  Null and empty texts have size
    0 and give nothing; null is a source of its own.  The same rows and seed give
    the same mix, in any partitioning.  An empty table gives an empty result.
    """
    quality = F.round(F.greatest(F.lit(0.1), F.least(F.lit(1.0), text_quality(F.col("text")))) * 10).cast("int")
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        quality.alias("grade"), chance.alias("chance"))
    drawn = store_intermediate(drawn, "mix").withColumn("key", -F.log("chance") * 10 / F.col("grade"))

    counts = [F.count(F.when(F.col("grade") == g, 1)).alias(f"n{g}") for g in GRADES]
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"), *counts)
    sources = source_targets(sizes, weights, epochs, most).withColumnRenamed("source", "_source")
    sources = sources.withColumn("passes", F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))))
    sources = sources.withColumn("budget", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    rows = drawn.join(sources, F.col("source").eqNullSafe(F.col("_source")))

    # The share of the source's keys expected below this one, from the number of documents of each grade.
    below = reduce(lambda a, b: a + b, [F.col(f"n{g}") * (1 - F.exp(-F.col("key") * g / 10)) for g in GRADES]) / F.col("n")
    ranges = F.ceil(F.col("n") / range_rows)
    rows = rows.withColumn("part", F.least(F.floor(below * ranges), ranges - 1)).select(
        "doc_id", "source", "size", "source_size", "target", "passes", "budget", "key", "source_no", "part")
    starts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("source_no", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(starts, ["source_no", "part"]))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - F.col("start") - F.col("inside")))
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("passes") * F.col("size") + extra).cast("long").alias("taken"))
