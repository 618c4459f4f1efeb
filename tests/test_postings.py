"""The stored search index and batches of searches answer like a search of all texts, from fewer postings."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlens.operators import postings, search


@pytest.fixture(scope="module")
def statuses(spark, sf_dir):
    return search.corpus(spark.read.parquet(f"{sf_dir}/status_stream.parquet")).persist()


@pytest.fixture(scope="module")
def index(statuses, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("search") / "index")
    postings.write_index(statuses, path)
    return path


@pytest.mark.parametrize("keyword", ["Vantor debate", "virus", " the  VIRUS the ", "pellam vantor virus", "café", "nowhere", "", None])
def test_equals_a_search_of_all_texts(spark, statuses, index, keyword):
    ranked = lambda t: [tuple(r) for r in t.select("rank", "status_id", "score").orderBy("rank").collect()]
    assert ranked(postings.search_index(spark, index, keyword)) == ranked(search.search(statuses, keyword))


def test_blocks_out_of_reach_are_not_scored(spark, index):
    whole = spark.read.parquet(f"{index}/postings").where("term = 'virus'").agg(F.sum("docs")).first()[0]
    rows, _, _ = postings.open_postings(spark, index, "virus")
    assert 0 < rows.agg(F.sum("docs")).first()[0] < whole / 2


def test_later_searches_read_no_text(spark, index):
    plan = postings.search_index(spark, index, "Vantor debate")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "text" not in plan


def test_empty_corpus(spark, statuses, tmp_path):
    postings.write_index(statuses.limit(0), f"{tmp_path}/index")
    assert postings.search_index(spark, f"{tmp_path}/index", "virus").count() == 0


def test_batches_rank_like_single_searches_in_any_parts(spark):
    # Made-up statuses: a few common words, in texts of 1 to 40 words.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randint(1, 40)))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "status_id long, text string").withColumn("tokens", F.split("text", " ")).persist()
    keywords = ["a", "h", "a b", "H g h", "a b c d", "nowhere", "nowhere e", " ", None]
    requests = spark.createDataFrame(list(enumerate(keywords)), "request_id long, keyword string")
    want = {(i, r["rank"], r["status_id"], r["score"]) for i, k in enumerate(keywords) for r in search.search(docs, k).collect()}
    for part_docs, batch_queries in ((10_000, 100), (300, 2)):
        found = search.batch_search(docs, requests, part_docs=part_docs, batch_queries=batch_queries)
        assert {tuple(r) for r in found.collect()} == want and len(want) == 60


def test_batches_read_each_text_once(spark):
    # Made-up statuses: repeated ids, a text without words, a missing text, and words that nobody asks for.
    rows = [(1, 1, "virus vote"), (1, 2, "virus"), (1, 1, "virus vote"), (2, 1, "..."), (3, 1, None), (4, 1, "plan plan"), (5, 1, "Virus"), (6, 1, "")]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    seen = spark.createDataFrame(rows, "status_id long, received_at long, text string")
    docs = search.corpus(seen.withColumn("text", counted.asNondeterministic()("text")), fields=[])
    requests = spark.createDataFrame([(1, "VIRUS"), (2, "vote virus vote"), (3, "..."), (4, None), (5, "nowhere")], "request_id long, keyword string")
    found = search.batch_search(docs, requests)
    assert read.value == len(rows)
    plain = search.corpus(seen, fields=[])
    want = {(i, r["rank"], r["status_id"], r["score"]) for i, k in ((1, "virus"), (2, "virus vote")) for r in search.search(plain, k).collect()}
    assert {tuple(r) for r in found.collect()} == want and len(want) == 4
    assert search.batch_search(docs, requests.where("request_id > 2")).count() == 0
    assert search.batch_search(docs.limit(0), requests).count() == 0


def test_long_texts_that_cannot_win_are_not_scored(monkeypatch):
    # Made-up weights: status i has i words, and the shortest texts weigh most.
    found = pd.DataFrame({"word": 7, "status_id": range(1, 6401), "len": range(1, 6401), "w": [1 / n for n in range(1, 6401)]})
    asked = pd.DataFrame({"query": ["x"], "asked": [7]})
    scored, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, w: scored.append(len(at)) or count(at, w))
    best = search.best_in_part(found, asked)
    assert list(best["status_id"]) == list(range(1, 11)) and sum(scored) == 100
