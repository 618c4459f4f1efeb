"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table; the next one
reads it from Parquet.  All but the last return the columns of ``documents``.  Rows
that share a doc_id count as one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import jaccard, lines, mixing, pieces, toxicity
from postlens.llm.jobs import held_out
from postlens.llm.joins import beside_texts
from postlens.sources.tables import read_table, store_intermediate


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, doesn't call toxic."""
    model = toxicity.train_model(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity.with_toxicity(docs, model, "_score").where("_score < 0.5").select(docs.columns)


#: Least share of a document's characters that earlier documents don't hold.
OWN_SHARE = 0.1


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with hardly any text of their own are dropped."""
    sized = docs.withColumn("_size", F.length("text"))
    cut = lines.remove_shared_passages(sized, out="_cut").where(
        (F.col("_cut") == 0) | (F.length(F.trim("text")) >= OWN_SHARE * F.col("_size")))
    return cut.withColumn("n_chars", F.when(F.col("_cut") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    groups = jaccard.near_duplicates(docs, words=5, percent=80)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(beside_texts(gone, "gone"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as a mix of the sources takes it: not at all, once or twice."""
    taken = (mixing.mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.join(beside_texts(taken, "taken"), F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids): piece ids of each whole text."""
    encoded = pieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored in the shared job folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store_intermediate(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
