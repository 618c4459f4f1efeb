"""Joining whole texts with a table about some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import store_intermediate

#: Largest table sent to every task.
BROADCAST_BYTES = 32 << 20


def _bytes(column: Column, kind: T.DataType) -> Column:
    """About how much memory a value takes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.size(column), F.lit(0)) * 8 + 24
    if isinstance(kind, T.MapType):
        return F.coalesce(F.size(column), F.lit(0)) * 16 + 48
    if isinstance(kind, T.StructType):
        return sum((_bytes(column[f.name], f.dataType) for f in kind), F.lit(16))
    return F.lit(8)


def beside_texts(table: DataFrame, name: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Store a ``table`` of numbers or short texts, and mark it for broadcast if it takes at most about ``max_bytes``.

    Texts then stay where they are; a larger table is joined by a shuffle.
    """
    table = store_intermediate(table, name)
    size = table.agg(F.sum(sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in table.schema), F.lit(16)).cast("long"))).first()[0]
    return F.broadcast(table) if (size or 0) <= max_bytes else table
