"""Distributed table profiles: counts, frequency tables, summaries, buckets, top-k.

Every profile aggregates with partial (map-side) aggregation first, so hot
values cost a few rows per task in the shuffle.  Nothing gathers a whole
column into one task: exact medians are found from an approximate bracket
plus exact counts, top-k uses per-task top-k merges, and dense time
buckets are generated with a distributed range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ordering import number_within, running_sums
from postlens.sources.tables import store_intermediate

# Rank accuracy of the sketch that brackets exact medians.
BRACKET_ACCURACY = 100_000


def null_profile(df: DataFrame) -> DataFrame:
    """One row per top-level column: feature, data_type, nulls, non_nulls."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"), F.col(f"_nn{i}").alias("non_nulls"))
        for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(entries))


def long_values(df: DataFrame, fields: dict[str, Column], value_type: str = "string") -> DataFrame:
    """``field, value`` rows from named value expressions (one row per input row and field)."""
    entries = F.array(*[F.struct(F.lit(k).alias("field"), v.cast(value_type).alias("value")) for k, v in fields.items()])
    return df.select(F.inline(entries))


def value_counts(long: DataFrame) -> DataFrame:
    """Frequency of each non-NULL value per field, ranked by count then value.

    Counts are partially aggregated; ranks come from a range-partitioned
    numbering, so even a field with very many distinct values is ranked by
    many tasks.
    """
    counts = long.where(F.col("value").isNotNull()).groupBy("field", "value").count()
    ranked = number_within(counts, "field", [F.desc("count"), F.asc("value")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest count (ties by key), with rank 1..k.

    ``orderBy().limit()`` runs as a per-task top-k merged once, so the
    window afterwards sorts at most ``k`` rows.
    """
    top = counts.orderBy(F.desc("count"), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc(key))))


def summary(long: DataFrame) -> DataFrame:
    """Per measure: n, mean, exact median and sample standard deviation.

    Two passes over the values.  The first computes n, mean, standard
    deviation and a quantile-sketch bracket around the middle ranks (one
    small row per measure, read on the driver).  The second counts, in one
    aggregate, the values below each bracket and the distinct values inside
    it; only those are ranked, by range, so no task ever sorts a whole
    measure or a whole bracket.
    """
    vals = long.where(F.col("value").isNotNull())
    eps = 3.0 / BRACKET_ACCURACY
    stats = vals.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.percentile_approx("value", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], BRACKET_ACCURACY).alias("_b"),
    ).collect()
    spark = long.sparkSession
    schema = "measure string, n bigint, mean double, stddev double, median double"
    if not stats:
        return spark.createDataFrame([], schema).select("measure", "n", "mean", "median", "stddev")
    medians = exact_middle(vals, {r["measure"]: (r["_b"][0], r["_b"][1], r["n"]) for r in stats})
    rows = [(r["measure"], r["n"], r["mean"], r["stddev"], medians.get(r["measure"])) for r in stats]
    return spark.createDataFrame(rows, schema).select("measure", "n", "mean", "median", "stddev")


def exact_middle(vals: DataFrame, brackets: dict) -> dict:
    """Exact median per measure, given brackets ``{measure: (lo, hi, n)}`` that contain it.

    One aggregate counts the values below each bracket (one row per
    measure) and the occurrences of each distinct value inside it; a
    running count over those distinct values, shared by many tasks, finds
    the two middle ranks.
    """
    def lit_map(i):
        return F.create_map(*[x for m, b in sorted(brackets.items()) for x in (F.lit(m), F.lit(float(b[i])))])

    lo = F.try_element_at(lit_map(0), F.col("measure"))
    hi = F.try_element_at(lit_map(1), F.col("measure"))
    v = F.col("value")
    keyed = vals.select("measure", F.when(v < lo, F.lit(None)).otherwise(v).alias("v"),
                        (v < lo).alias("below")).where(F.col("below") | ((v >= lo) & (v <= hi)))
    counts = store_intermediate(keyed.groupBy("measure", "below", "v").agg(F.count(F.lit(1)).alias("c")), "middle-counts")
    totals = {(r["measure"], r["below"]): r["c"] for r in counts.groupBy("measure", "below").agg(F.sum("c").alias("c")).collect()}
    inside = counts.where(~F.col("below")).select("measure", "v", "c")
    cum = running_sums(inside, ["measure", "v"], ["c"])
    # Values before a measure's first one: those below its bracket, instead of those of the measures before it.
    shift, earlier = {}, 0
    for m in sorted(brackets):
        shift[m] = totals.get((m, True), 0) - earlier
        earlier += totals.get((m, False), 0)
    ranks = F.create_map(*[x for m, b in sorted(brackets.items())
                           for x in (F.lit(m), F.array(F.lit((b[2] - 1) // 2), F.lit(b[2] // 2)))])
    offs = F.create_map(*[x for m, n in shift.items() for x in (F.lit(m), F.lit(n))])
    pos = F.try_element_at(offs, F.col("measure")) + F.col("cum_c")
    k = F.try_element_at(ranks, F.col("measure"))
    # The value at 0-based rank r is the first whose cumulative count exceeds r.
    picked = cum.groupBy("measure").agg(
        F.min_by("v", F.when(pos > k[0], pos)).alias("m1"),
        F.min_by("v", F.when(pos > k[1], pos)).alias("m2"),
    ).collect()
    return {r["measure"]: (r["m1"] + r["m2"]) / 2.0 for r in picked if r["m1"] is not None and r["m2"] is not None}


def dense_buckets(times: DataFrame, ts_col: str, unit: str, seconds: int, name: str,
                  counts: dict[str, Column]) -> DataFrame:
    """Counts per time bucket from the first to the last bucket, empty ones included.

    Buckets are generated by a distributed ``range`` between the two bounds
    (two scalars read on the driver), then left-joined to the counts.
    """
    spark = times.sparkSession
    b = times.where(F.col(ts_col).isNotNull()).withColumn("_bucket", F.date_trunc(unit, ts_col))
    # The per-bucket counts (one row per non-empty bucket) are stored once, so
    # the input is scanned a single time for both the bounds and the counts.
    agg = store_intermediate(b.groupBy("_bucket").agg(*[c.alias(k) for k, c in counts.items()]), "bucket-counts")
    bounds = agg.agg(F.unix_seconds(F.min("_bucket")).alias("lo"), F.unix_seconds(F.max("_bucket")).alias("hi")).first()
    if bounds["lo"] is None:
        empty = agg.select(F.col("_bucket").alias(name), *counts.keys())
        return empty.where(F.lit(False))
    n = (bounds["hi"] - bounds["lo"]) // seconds + 1
    grid = spark.range(0, n).select(F.timestamp_seconds(F.lit(bounds["lo"]) + F.col("id") * seconds).alias(name))
    out = grid.join(agg, grid[name] == agg["_bucket"], "left")
    return out.select(name, *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in counts])


def equal_width_histogram(long: DataFrame, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per measure from its min to max; last bin closed.

    With min = max every value falls in bin 1.  All bins appear, empty ones
    with 0.
    """
    vals = long.where(F.col("value").isNotNull())
    bounds = vals.groupBy("measure").agg(F.min("value").cast("double").alias("lo"), F.max("value").cast("double").alias("hi"))
    v = F.col("value").cast("double")
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(float(bins)) * (v - F.col("lo")) / (F.col("hi") - F.col("lo")))).cast("int")))
    counted = vals.join(F.broadcast(bounds), "measure").groupBy("measure", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("hi") - F.col("lo")) / bins
    grid = bounds.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select("measure", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                       (F.col("lo") + F.col("bin") * width).alias("bin_hi"))
    out = grid.join(counted, ["measure", "bin"], "left")
    return out.select("measure", "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


# Values that the frequent-items sketch keeps; it bounds memory and the error.
SKETCH_ITEMS = 10_000


def heavy_hitters(items: DataFrame, key: str, top: int, tracked: int = SKETCH_ITEMS) -> DataFrame:
    """The ``top`` most frequent values of ``key`` with estimated counts.

    An estimate is never below the exact count and exceeds it by at most a few
    occurrences in ``tracked``; with fewer distinct values it is exact.
    """
    found = items.where(F.col(key).isNotNull()).agg(F.call_function("approx_top_k", F.col(key), F.lit(top), F.lit(tracked)).alias("_top"))
    return found.select(F.inline("_top")).toDF(key, "count")
