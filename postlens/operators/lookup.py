"""Bounded lookup tables.

Gazetteers, stop lists and sentiment lexicons are small, fixed inputs.  A
job may turn one into a literal map (evaluated per row, no shuffle at all)
or broadcast it, but only after checking that it really is small: the
check reads at most ``limit + 1`` rows.  Callers fall back to a join when a
table is larger than the limit; ``beside_texts`` does that for lookups inside
per-row expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table inlined into a plan as literals.
LITERAL_LIMIT = 20_000
# Largest lookup table broadcast to every executor.
BROADCAST_LIMIT = 1_000_000


class LookupTooLarge(ValueError):
    """A lookup table exceeded the size bound for inlining."""


def bounded_rows(df: DataFrame, limit: int = LITERAL_LIMIT) -> list:
    """Rows of a lookup table, or ``LookupTooLarge`` if it has more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"lookup table has more than {limit} rows")
    return rows


def fits(df: DataFrame, limit: int = LITERAL_LIMIT) -> bool:
    """True when a lookup table has at most ``limit`` rows."""
    return df.limit(limit + 1).count() <= limit


def beside_texts(df: DataFrame, text_col: str, tokens: Callable[[Column], Column], table: DataFrame, out: str) -> DataFrame:
    """Add ``out``: a map of those tokens of each text that a large table (word, value) holds, to their values.

    Distinct texts are joined with the table word by word, so a row gets only the
    entries that it needs.  Texts without any have a NULL map.
    """
    words = df.select(F.col(text_col).alias("_text")).where("_text is not null").distinct().select(
        "_text", F.explode(F.array_distinct(tokens(F.col("_text")))).alias("_word"))
    found = words.join(table.toDF("_word", "_value"), "_word").groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_value"))).alias(out))
    return df.join(found, df[text_col] == found["_text"], "left").drop("_text")
