"""Whole-table jobs over the operators: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import jaccard, licenses, lines, main_text, mixing, near_vectors, pieces, ranking, token_files, top_k, toxicity, urls
from postlens.session import job_dir
from postlens.sources.tables import read_table


def held_out(doc_id="doc_id"):
    """True for the fifth of the documents whose labels no model may learn."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), toxicity.train_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 90 % or more."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = lines.remove_shared_passages(docs)
    return cut.select("doc_id", "text", "cut_lines")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1, repeating."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.piece_digests(read_table(spark, tables_dir, "documents"), model)


#: Which urls to read.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for the url of every page."""
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids, each with the end id 1, and describe them as read back from the files."""
    folder = job_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, folder, end_id=1)
    return token_files.token_checksums(token_files.read_token_files(spark, folder))


def nearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k.top_products(read_table(spark, tables_dir, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark text best."""
    return ranking.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.with_main_text(read_table(spark, tables_dir, "pages"), "text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
