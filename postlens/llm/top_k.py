"""Exact search for the highest inner products with a vector-approximation file.

Vectors are packed into blocks.  In each block every component is replaced by one
of 256 cells of equal width, whose limits bound the inner product with any query from above.
A query scans the cells, then reads the k exact vectors with the highest bounds and
those others whose bound reaches the k-th best score so far.  The best of all blocks win.
Queries are packed too, so a task holds one block of each side, at any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256


def cell_bounds(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers (rows x components), and for each component its lowest value and the width of its cells.

    ``lowest + number * width`` is the upper limit of a cell.
    """
    lowest = vectors.min(axis=0).astype(float)
    width = (vectors.max(axis=0) - lowest) / (CELLS - 1)
    cells = np.ceil((vectors - lowest) / np.where(width > 0, width, 1))
    return np.minimum(cells, CELLS - 1).astype(np.uint8), lowest, width


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of each query's ``k`` best vectors in the block, ties to smaller ids."""
    cells, lowest, width = cell_bounds(vectors)
    weights = queries.astype(float)
    most = (weights * width) @ cells.T
    # Where a query is negative, the lower limit of a cell gives the highest product.
    base = weights @ lowest - np.minimum(weights, 0) @ width
    # Rounding of large sums must not hide a vector.
    most += (base + np.abs(weights) @ (np.abs(lowest) + CELLS * width) * 1e-9)[:, None]
    out = []
    for query_id, query, bound in zip(query_ids.tolist(), queries, most):
        near = np.flatnonzero(ids != query_id)
        if len(near) > k:
            bound = bound[near]
            first = near[np.argpartition(bound, -k)[-k:]]
            near = near[bound >= (vectors[first] @ query).min()]
        score = vectors[near] @ query
        best = np.lexsort((ids[near], -score))[:k]
        out += [(query_id, i, s) for i, s in zip(ids[near[best]].tolist(), score[best].tolist())]
    return out


def is_finite(embedding: Column) -> Column:
    """Whether every component is a finite number; null if the vector is null."""
    return F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def whole_numbers(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    return F.when(is_finite(embedding), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 4096, query_rows: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of (vec_id, embedding) with the highest score for each query.

    The score is the inner product of ``floor(scale * x)`` vectors.  Queries are
    the rows for which ``is_query`` holds; a query never finds its own vec_id.
    Ties go to the smaller vec_id.  Vectors that are null or empty or hold null or
    non-finite components take no part, nor do null ids; vectors of different
    lengths never meet.  Rows that share a vec_id are one query (its smallest
    vector) but several candidates.
    """
    # Filters on the given vectors: those on ``v`` would compute it again for each condition.
    rows = (vectors.where("vec_id is not null and size(embedding) > 0").where(is_finite(F.col("embedding")))
            .select("vec_id", whole_numbers(F.col("embedding"), scale).alias("v"), is_query.alias("asks"), F.size("embedding").alias("length")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-n // block_rows)), max(1, -(-asking // query_rows))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    given = rows.select("vec_id", "v", "length", own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = (rows.where("asks").groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("length", F.size("v"))
             .select("vec_id", "v", "length", own(query_blocks).alias("query_block"), every(blocks).alias("block")))

    def search(given: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(given) and len(asked):
            found = search_block(given["vec_id"].to_numpy(), np.stack(given["v"]), asked["vec_id"].to_numpy(), np.stack(asked["v"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["length", "block", "query_block"]
    found = given.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
