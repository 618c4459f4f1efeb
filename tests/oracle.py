"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "raw_posts", "parse_edges", "status_stream", "index_docs", "search_requests",
    "us_states", "us_cities", "lexicon", "stop_words",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, sorted([tuple(_norm(r[c]) for c in cols) for r in rows], key=repr)


def compare(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    con = duck(tables_dir)
    ref = con.execute(sql).fetchdf()
    want = rows_of(ref)
    if list(ref.columns) != cols:
        return False, f"columns differ: {cols} vs {list(ref.columns)}"
    if got == want:
        return True, f"{len(got)} rows equal"
    from collections import Counter

    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())
    extra = list((g - w).elements())
    unmatched = [r for r in extra if not _take_close(r, missing)]
    if not unmatched and not missing:
        return True, f"{len(got)} rows equal within float tolerance"
    return False, f"spark {len(got)} rows, sql {len(want)}; missing {missing[:3]}; extra {unmatched[:3]}"


def _close(a, b) -> bool:
    """Equal, with doubles allowed to differ in their last bits."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _take_close(row, pool: list) -> bool:
    """Remove and report a row of ``pool`` equal to ``row`` up to float rounding."""
    for i, cand in enumerate(pool):
        if _close(row, cand):
            del pool[i]
            return True
    return False
