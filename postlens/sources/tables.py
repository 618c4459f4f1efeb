"""Readers for the input tables and a writer for intermediate tables.

Every input table is one Parquet dataset under a tables folder, named after
the table.  Readers never infer types where a schema is declared, and
Catalyst prunes columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.session import job_dir

DECLARED = {
    "raw_posts": schemas.RAW_POST,
    "status_stream": schemas.STATUS,
    "index_docs": schemas.INDEX_DOC,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; the post tables are read with their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row per distinct id of what was computed row by row (id and results).

    Repeated ids carry the same text, so their results agree; the highest one is
    taken, which a NULL never is.  Results are computed before this shuffle, so that
    they travel instead of the texts.
    """
    results = F.struct(*[c for c in rows.columns if c != "id"])
    return rows.groupBy("id").agg(F.max(results).alias("_r")).select("id", "_r.*")


def store(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet (all partitions, no coalescing) and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Materialise a table under the shared job folder and continue from it.

    This cuts lineage the durable way: the data sits in the cluster's shared
    storage, so a lost executor costs a re-read, not a recomputation.
    """
    return store(df, job_dir(df.sparkSession, name))
