"""Ranked search against scoring every document, on rows made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from postlens.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RNG = random.Random(11)
VOCABULARY = [f"w{k}" for k in range(400)] + ["Été", "中文", "naïve"]


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(n):
    """Few words are common and most are rare."""
    return " ".join(VOCABULARY[int(len(VOCABULARY) * RNG.random() ** 3)] for _ in range(n))


def plain_ranking(docs, text, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scores = Counter()
    for word, times in Counter(terms(text)).items():
        df = sum(word in c for _, c in counts)
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for row, (_, c) in enumerate(counts):
            if c[word]:
                length = 25 + 75 * c.total() * n_docs // total
                scores[row] += times * weight * (1_000_000_000 * c[word] // (1000 * c[word] + 8 * length))
    best = sorted((-s, counts[row][0]) for row, s in scores.items() if s > 0)[:k]
    return [(rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]


@pytest.mark.parametrize("group, block, short", [(200_000, 8192, 1 / 64), (40, 50, 1 / 8), (200_000, 7, 0)])
def test_equals_scoring_every_document(spark, monkeypatch, group, block, short):
    monkeypatch.setattr(ranking, "BLOCK", block)
    monkeypatch.setattr(ranking, "SHORT", short)
    monkeypatch.setattr(ranking.query_groups, "__defaults__", (group,))
    same = prose(30)
    docs = [(k, prose(RNG.randint(1, 120))) for k in range(400)] + [(k, same) for k in range(400, 425)]
    docs += [(500, None), (501, ""), (502, " .,! "), (503, prose(50_000)), (7, docs[7][1]), (None, same)]
    items = [(1, prose(25)), (2, same), (3, "w0 w0 W1"), (4, "nowhere"), (5, None), (6, "..."), (2, same), (None, same), (7, prose(2000))]
    found = ranking.rank_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")).collect()
    for item in range(1, 8):
        got = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item)
        assert got == plain_ranking(docs, dict(items)[item], 10)
    assert {r.item_id for r in found} == {1, 2, 3, 7}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert ranking.rank_documents(none, one).count() == ranking.rank_documents(one, none).count() == 0
