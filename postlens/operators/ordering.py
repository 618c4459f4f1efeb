"""Positions and running sums over a global order, without a single-partition window.

Spark runs a window with an ``orderBy`` but no ``partitionBy`` in one task.
These helpers give the same results at any size: rows are range-partitioned
on the sort key, numbered or summed inside each partition, and shifted by
the totals of the partitions before them (a table of one row per partition,
or per partition and group, which is small and broadcast).  Range limits come
from a sample and differ between two runs of one plan, so the partitioned rows
are stored with their partition's number before they are counted and numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.tables import store_intermediate


def _parted(df: DataFrame, keys: list) -> DataFrame:
    return store_intermediate(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ordered")


def number_within(df: DataFrame, group: str | None, order: list[str | Column], out: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3... in ``order``, within each ``group`` value (or overall).

    A hot group is spread over many range partitions instead of landing in
    one task.
    """
    groups = [group] if group else []
    parted = _parted(df, [*groups, *order])
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order)))
    sizes = local.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = local.join(F.broadcast(offsets), ["_part", *groups])
    seq = (F.col("_offset") + F.col("_local")).cast("bigint")
    return numbered.withColumn(out, seq).drop("_part", "_local", "_offset")


def running_sums(df: DataFrame, order: list[str | Column], cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><col>``: the sum of ``col`` over all rows up to this one in ``order``.

    ``order`` must be a total order over the rows (ties would make the
    running sums depend on the partitioning).
    """
    parted = _parted(df, order)
    frame = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted
    for c in cols:
        local = local.withColumn(f"_l_{c}", F.sum(c).over(frame))
    totals = local.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    joined = local.join(F.broadcast(offsets), "_part")
    for c in cols:
        joined = joined.withColumn(prefix + c, F.col(f"_o_{c}") + F.col(f"_l_{c}"))
    return joined.drop("_part", *[f"_l_{c}" for c in cols], *[f"_o_{c}" for c in cols])
