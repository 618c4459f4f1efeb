"""Keyword search over live statuses: one query, or every logged request at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import postings, search
from postlens.session import job_dir
from postlens.sources.tables import read_table

DEFAULT_KEYWORD = "Vantor debate"
HIT_COLUMNS = ["rank", "status_id", "screen_name", "user_name", "text", "user_location", "created_at", "score"]


def keyword_search(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    docs = search.corpus(read_table(spark, tables_dir, "status_stream"))
    return search.search(docs, keyword).select(*HIT_COLUMNS)


def batch_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = search.corpus(read_table(spark, tables_dir, "status_stream"), fields=[])
    return search.batch_search(docs, read_table(spark, tables_dir, "search_requests"))


def indexed_keyword_search(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``keyword_search`` from a stored index, which is written first and can answer any further keyword."""
    docs = search.corpus(read_table(spark, tables_dir, "status_stream"))
    index = job_dir(spark, "search-index")
    postings.write_index(docs, index)
    return docs.join(F.broadcast(postings.search_index(spark, index, keyword)), "status_id").select(*HIT_COLUMNS)
