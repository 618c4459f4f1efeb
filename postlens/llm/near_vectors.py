"""Near-duplicate vectors by product quantisation over coarse inverted lists.

Vectors are scaled to length 1 and sorted into cells around coarse centroids.  A
list keeps each vector's residual as one code per subspace, with the length of
the error.  Vectors probe all cells whose border is near enough: if two vectors
are within distance r, one of them is within r / 2 of the border between their
cells, so the probes miss no pair.  In a list, distances come from a table per
query; they are wrong by the stored error at most, which rules out most vectors
without a miss.  The cosine of the rest is computed in double precision.

Lists are cut into blocks, so a task holds a bounded number of vectors a side.
A block returns a count and one link per vector, not its pairs.  Equal vectors
are one vector with a count from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.hashing import local_components
from postlens.operators.graph import connected_components
from postlens.sources.tables import store_intermediate

SUBSPACES, CODES = 8, 256


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids, and per subspace the centroids of the residuals."""

    cells: np.ndarray
    books: list[np.ndarray]

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1))


def k_means(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """At most ``k`` centroids of ``x``; the start is taken at even steps, so that reruns agree."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(turns):
        near = _distances(x, centroids).argmin(1)
        count = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        centroids[count > 0] = sums[count > 0] / count[count > 0, None]
    return centroids


def fit(sample: np.ndarray, cells: int) -> Quantiser:
    centroids = k_means(sample, cells)
    residual = sample - centroids[_distances(sample, centroids).argmin(1)]
    return Quantiser(centroids, [k_means(part, CODES) for part in np.array_split(residual, min(SUBSPACES, sample.shape[1]), axis=1)])


def _unit(vectors: pd.Series, length: int) -> np.ndarray:
    """Vectors of length 1, filled up with zeros to the table's longest."""
    out = np.zeros((len(vectors), length))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out / np.linalg.norm(out / np.abs(out).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(out).max(axis=1, keepdims=True)


def _place(pdf: pd.DataFrame, quantiser: Quantiser, reach: float) -> pd.DataFrame:
    """Each vector's own cell, codes and error, and the cells it probes."""
    x = _unit(pdf["embedding"], quantiser.cells.shape[1])
    distance = _distances(x, quantiser.cells)
    own = distance.argmin(1)
    between = np.sqrt(_distances(quantiser.cells, quantiser.cells))[own]
    margin = (distance - distance[np.arange(len(x)), own][:, None]) / (2 * np.maximum(between, 1e-12))
    margin[np.arange(len(x)), own] = 0
    residual = x - quantiser.cells[own]
    codes, error = [], np.zeros(len(x))
    for part, book in zip(quantiser.split(residual), quantiser.books):
        d = _distances(part, book)
        codes.append(d.argmin(1))
        error += ((part - book[codes[-1]]) ** 2).sum(1)
    return pd.DataFrame({
        "label": pdf["label"], "length": pdf["length"], "vec_id": pdf["vec_id"], "copies": pdf["copies"], "embedding": pdf["embedding"],
        "own": own, "codes": list(np.stack(codes, 1)), "error": np.sqrt(error),
        "probes": [np.flatnonzero(m <= reach / 2 + 1e-6) for m in margin]})


def links_in_block(query: pd.DataFrame, listed: pd.DataFrame, cell: int, quantiser: Quantiser, min_cosine: float) -> pd.DataFrame:
    """(vec_id, links, root): links found in one list's block, counted for both sides, with one linked vec_id each."""
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine))
    x, y = (_unit(t["embedding"], quantiser.cells.shape[1]) for t in (query, listed))
    codes, error = np.stack(listed["codes"]), listed["error"].to_numpy()
    seen = np.zeros((len(x), len(y)))
    for k, (part, book) in enumerate(zip(quantiser.split(x - quantiser.cells[cell]), quantiser.books)):
        seen += _distances(part, book)[:, codes[:, k]]
    a_id, b_id, own = query["vec_id"].to_numpy(), listed["vec_id"].to_numpy(), query["own"].to_numpy()
    # Pairs that probe each other's cells count in the cell with the higher number.
    back = np.zeros((len(y), len(quantiser.cells)), bool)
    for row, probes in zip(back, listed["probes"]):
        row[probes] = True
    valid = np.where((own == cell)[:, None], a_id[:, None] < b_id, ~back[:, own].T | (own < cell)[:, None])
    a, b = np.nonzero(valid & (np.sqrt(seen) - error <= reach + 1e-6))
    close = np.einsum("ij,ij->i", x[a], y[b]) >= min_cosine
    a, b = a[close], b[close]
    ids = np.concatenate([a_id, b_id])
    links = np.concatenate([np.bincount(a, listed["copies"].to_numpy()[b], len(x)), np.bincount(b, query["copies"].to_numpy()[a], len(y))])
    ranked, node = np.unique(ids, return_inverse=True)
    root = local_components(node[a], node[len(x) + b], len(ranked))
    return pd.DataFrame({"vec_id": ids, "links": links.astype("int64"), "root": ranked[root[node]]})[links > 0]


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, sample_rows: int = 20_000, block_rows: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Two vectors are linked when their labels are equal and their cosine is
    ``min_cosine`` or more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable over links, ``kept`` marks
    the vector with that id.  Null labels, and vectors that are null, empty or
    zero or hold null or non-finite components, have no links; vectors of
    different lengths are never linked.  Rows that share a vec_id are linked if
    their vectors are.  The quantiser is fitted on ``sample_rows`` vectors chosen by
    a hash of their id; all vectors are indexed and searched.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select("vec_id", "label", x.cast("array<double>").alias("embedding"), F.coalesce(good, F.lit(False)).alias("good"))
    usable = rows.where("good and label is not null and vec_id is not null")
    same = store_intermediate(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                              .withColumn("length", F.size("embedding")), "vectors")
    n, longest = same.agg(F.count("*"), F.max("length")).first()
    result = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    if not n:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = same.orderBy(F.xxhash64("first"), "first").limit(sample_rows).select("embedding").toPandas()["embedding"]
    trained = spark.sparkContext.broadcast(fit(_unit(sample, longest), min(1024, int(n ** 0.5) // 2 + 1)))
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))

    def place(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 2048):
                yield _place(pdf.iloc[at:at + 2048], trained.value, reach)

    columns = "vec_id long, copies long, embedding array<double>, own int, codes array<int>, error double, probes array<int>"
    placed = store_intermediate(same.withColumnRenamed("first", "vec_id").mapInPandas(place, f"label {dict(same.dtypes)['label']}, length int, {columns}"), "placed")
    lists = ["label", "length", "cell"]
    queries = placed.withColumn("cell", F.explode("probes"))
    sizes = queries.groupBy(lists).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("query_blocks"),
                                       F.greatest(F.lit(1), F.ceil(F.count_if(F.col("own") == F.col("cell")) / block_rows)).cast("int").alias("blocks"))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    listed = placed.withColumn("cell", F.col("own")).join(sizes, lists).withColumn("block", own("blocks")).withColumn("query_block", every("query_blocks"))
    queries = queries.join(sizes, lists).withColumn("query_block", own("query_blocks")).withColumn("block", every("blocks"))

    def search(key, query: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        if not len(query) or not len(listed):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}).astype("int64")
        return links_in_block(query, listed, key[2], trained.value, min_cosine)

    keys = [*lists, "block", "query_block"]
    listed = listed.toDF(*listed.columns)  # new column identities: both sides come from one table
    found = store_intermediate(queries.drop("codes", "error", "probes").groupBy(keys).cogroup(listed.groupBy(keys))
                               .applyInPandas(search, "vec_id long, links long, root long"), "vector_links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    same = (same.select("label", "embedding", F.col("first").alias("vec_id"), "copies").join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                    F.coalesce("component", "vec_id").alias("component")))
    result = result.join(same, ["label", "embedding"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return result.select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
