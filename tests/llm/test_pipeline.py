"""Every stage of the corpus pipeline on odd rows, on no rows, and all stages in a row."""

import os
import random

import pytest

import corpus_pipeline

RNG = random.Random(8)
# Invented words stand for insults.
INSULTS = ["grubnak", "fozzle", "plimsk"]


def prose(n):
    return " ".join(f"w{RNG.randint(0, 300)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage, near = prose(55), prose(120)
    texts = {i: prose(30) + (" " + " ".join(INSULTS) if i % 5 == 0 else "") for i in range(200)}
    texts |= {200: None, 201: "", 202: "  \n ", 203: f"{prose(20)}\n{passage}", 204: f"{prose(20)}\n{passage}", 205: near,
              206: near.replace(near.split()[50], "other", 1), 207: prose(60), 208: None, 209: "word", 210: prose(60_000)}
    texts[208] = texts[207]
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 4}" if i % 7 else None, len(t) if t else None) for i, t in texts.items()]
    rows += [rows[1], rows[203], (None, "no id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, None, int(i % 5 == 0)) for i in range(200)] + [(999, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(table):
    return {r.doc_id for r in table.select("doc_id").collect()}


def test_decisions_of_each_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    every = ids(docs)
    clean = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert ids(clean) == {i for i in every if i is None or i >= 200 or i % 5}
    cut = corpus_pipeline.drop_shared_passages(spark, docs, tables)
    # One is an exact copy, the other has a single word of its own.
    assert ids(cut) == every - {206, 208}
    text = {r.doc_id: r for r in cut.collect()}
    assert "\n" in text[203].text and "\n" not in text[204].text and text[204].n_chars == len(text[204].text)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert ids(single) == every - {206, 208}
    mixed = corpus_pipeline.mix(spark, docs, tables)
    copies = {i: 0 for i in every}
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert copies[200] == copies[201] == 0 and max(copies[i] for i in every if i not in (1, 203)) == 2
    assert all(t.columns == docs.columns for t in (clean, cut, single, mixed))
    assert corpus_pipeline.encode(spark, docs, tables).count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_without_rows_and_with_clashing_columns(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert stage(spark, docs.limit(0), tables).count() == 0
    names = ["score", "cut_lines", "component_id", "size", "taken", "ids", "n_tokens", "key", "node", "variant"]
    wide = docs.where("doc_id > 190").selectExpr("*", *[f"'x' AS {n}" for n in names])
    found = stage(spark, wide, tables)
    assert found.count() > 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == wide.columns and {tuple(r) for r in found.select(names).collect()} == {("x",) * len(names)}


def test_all_stages(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert found and all(r.n_tokens == len(r.ids) for r in found)
    assert not {r.doc_id for r in found} & {0, 5, 10, 206, 208}
