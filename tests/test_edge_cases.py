"""Hand-derived cases for the row-level rules, on rows built here (all text is made up)."""

import datetime as dt
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlens.functions import dates, text
from postlens.operators import geo, ordering, polarity, profile, routing, sentiment
from postlens.sources import archive

STATES = [("AL", "Alabama"), ("CA", "California"), ("DC", "District of Columbia"), ("FL", "Florida"),
          ("IN", "Indiana"), ("ME", "Maine"), ("MT", "Montana"), ("NY", "New York"), ("OH", "Ohio"),
          ("OR", "Oregon"), ("PR", "Puerto Rico"), ("TX", "Texas"), ("VA", "Virginia"),
          ("WA", "Washington"), ("WV", "West Virginia"), ("WY", "Wyoming")]
CITIES = [("Seattle", "Washington", 700000), ("Jackson", "Mississippi", 150000), ("Jackson", "Tennessee", 60000),
          ("Springfield", "Illinois", 110000), ("Springfield", "Missouri", 160000), ("Austin", "Texas", 900000),
          ("Portland", "Oregon", 600000), ("Portland", "Maine", 66000), ("Washington", "District of Columbia", 690000),
          ("San Juan", "Puerto Rico", 340000), ("San Juan", "Texas", 40000), ("Tiny", "Ohio", 50000)]
LOCATIONS = [
    ("WY", "Wyoming"), ("jackson hole WY", None), (" nowhere Montana", "Montana"), ("Seattle", None),
    ("Springfield", "Washington"), ("Seattle WA", "Washington"), ("Austin, TX", "Texas"), ("Austin OH", None),
    ("living in Texas", "Indiana"), ("West Virginia", "Virginia"), ("New York", None), ("New York, NY", "New York"),
    ("San Diego CA", "California"), ("Washington DC", "District of Columbia"), ("Washington", None),
    ("Texas, USA", None), ("Portland OR", "Oregon"), ("Austin Austin", "Washington"), ("florida", "Florida"),
    ("", None), ("null", None), (None, None), ("Tiny Tiny", None),
]


@pytest.fixture(scope="module")
def gazetteers(spark):
    states = spark.createDataFrame([(a, 0.0, 0.0, n) for a, n in STATES], "abrev string, lat double, long double, name string")
    cities = spark.createDataFrame([(c, s, 0.0, 0.0, p, 1.0) for c, s, p in CITIES],
                                   "city string, state_name string, lat double, lng double, population long, density double")
    return states, cities


def _resolve(spark, states, cities, join_path):
    df = spark.createDataFrame([(i, loc) for i, (loc, _) in enumerate(LOCATIONS)], "i int, location string")
    if join_path:
        out = geo._resolve_by_join(df, "location", "state", states, cities, geo.FALLBACK_STATE)
    else:
        out = geo.resolve_location(df, "location", "state", states, cities, drop_unresolved=False)
    return {r["i"]: r["state"] for r in out.collect()}


@pytest.mark.parametrize("join_path", [False, True], ids=["inlined", "joined"])
def test_location_rules(spark, gazetteers, join_path):
    got = _resolve(spark, *gazetteers, join_path)
    for i, (loc, want) in enumerate(LOCATIONS):
        assert got[i] == want, (loc, got[i], want)


def test_drop_unresolved(spark, gazetteers):
    df = spark.createDataFrame([("WY",), ("Seattle",)], "location string")
    out = geo.resolve_location(df, "location", "parsed_location", *gazetteers)
    assert [r["parsed_location"] for r in out.collect()] == ["Wyoming"]


def test_load_cities_threshold(spark, gazetteers):
    names = {r["city"] for r in geo.load_cities(gazetteers[1]).collect()}
    assert "Tiny" not in names and "Austin" in names and "San Juan" in names


def _one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_date_parts(spark):
    df = spark.createDataFrame([("Thu Oct 01 01:02:03 +0000 2020",), ("2020-10-28T13:05:09.000-07:00",), (None,),
                                ("Thu Okt 01 01:02:03 +0000 2020",)], "x string")
    day, month = dates.date_parts(F.col("x"))
    rows = [(r[0], r[1]) for r in df.select(day, month).collect()]
    assert rows == [("01", "10"), (None, None), (None, None), (None, None)]


def test_archive_time(spark):
    ts = _one(spark, "Wed Oct 30 01:02:03 +0200 2024", dates.parse_archive_time)
    assert ts == dt.datetime(2024, 10, 29, 23, 2, 3)
    assert _one(spark, "2024-10-30T01:02:03.000-07:00", dates.parse_archive_time) is None


def test_document_time(spark):
    assert _one(spark, "2024-10-30T23:30:00.000-07:00", dates.parse_document_time) == dt.datetime(2024, 10, 31, 6, 30)
    assert _one(spark, "1730075246770", dates.document_epoch_millis) == 1730075246770
    assert _one(spark, "yesterday", dates.parse_document_time) is None


def test_client_name(spark):
    assert _one(spark, '<a href="https://example.com" rel="nofollow">Web App</a>', text.client_name) == "Web App"
    assert _one(spark, '<A HREF="https://x.example/?a=1&b=2">Q &amp; A <b>Pro</b></A>', text.client_name) == "Q & A Pro"
    assert _one(spark, "web", text.client_name) is None
    assert _one(spark, "", text.client_name) is None


def test_hashtags_and_mentions(spark):
    assert _one(spark, "#Vote #vote #café # #_x", text.hashtags) == ["Vote", "vote", "café", "_x"]
    assert _one(spark, "A TRUMPET solo", lambda c: text.mention_flag(c, "trump")) == 1
    assert _one(spark, None, lambda c: text.mention_flag(c, "trump")) == -1


def test_subject_scores(spark):
    edges = spark.createDataFrame([(1, 0, "liar", "nsubj", "vantor"), (1, 1, "is", "cop", "vantor"),
                                   (2, 0, "good", "nsubj", "pellam's")],
                                  "post_id long, pos int, governor string, relation string, dependent string")
    lex = spark.createDataFrame([("liar", -2.5), ("good", 2.0)], "word string, valence double")
    posts = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    out = {r["id"]: r for r in sentiment.add_subject_sentiment(posts, "id", edges, lex, ["vantor", "pellam"]).collect()}
    assert out[1]["vantor_sentiment"] == -0.5423 and out[1]["pellam_sentiment"] == 0.0
    assert out[2]["pellam_sentiment"] == 0.0 and out[3]["vantor_sentiment"] == 0.0
    sparse = sentiment.subject_scores_sparse(edges, lex, ["vantor", "pellam"]).collect()
    assert [(r["post_id"], r["subject"]) for r in sparse] == [(1, "vantor")]


def test_standin_words(spark):
    df = spark.createDataFrame([("Vantor is a liar and pellam is not good",), ("vantor",)], "t string")
    toks = sentiment.standin_tokens(F.col("t"))
    got = [r[0] for r in df.select(sentiment.standin_words(toks, "vantor")).collect()]
    assert got == [["liar"], []]
    got = [r[0] for r in df.select(sentiment.standin_words(toks, "pellam")).collect()]
    assert got == [["good"], []]


def test_polarity_sign(spark):
    lex = spark.createDataFrame([("good", 2.0), ("awful", -3.0)], "word string, valence double")
    df = spark.createDataFrame([(1, "good"), (2, "not good"), (3, "awful!!!"), (4, "nothing here"), (5, None)],
                               "id int, t string")
    out = {r["id"]: r for r in polarity.add_polarity(df, "t", lex).collect()}
    assert out[1]["compound"] > 0 and out[2]["compound"] < 0 and out[3]["compound"] < out[2]["compound"]
    assert out[4]["compound"] == 0.0 and out[4]["neu"] == 1.0 and out[5]["compound"] is None
    pairs = [("good", "good??"), ("good??", "good????"), ("good", "considerably good"), ("seldom good", "good"), ("good, yeah right", "good"), ("nothing", "good to die for")]
    for lower, higher in pairs:
        scores = polarity.add_polarity(spark.createDataFrame([(0, lower), (1, higher)], "id int, t string"), "t", lex).orderBy("id").collect()
        assert scores[0]["compound"] < scores[1]["compound"], (lower, higher)
    label = spark.createDataFrame([(0.0001,), (0.0,), (-0.0001,)], "c double").select(polarity.polarity_label(F.col("c")))
    assert [r[0] for r in label.collect()] == [1, 0, -1]


def test_summary_median_and_stddev(spark):
    long = spark.createDataFrame([("m", float(v)) for v in (1, 2, 3, 10)] + [("odd", 5.0), ("odd", None)],
                                 "measure string, value double")
    out = {r["measure"]: r for r in profile.summary(long).collect()}
    assert out["m"]["mean"] == 4.0 and out["m"]["median"] == 2.5 and round(out["m"]["stddev"], 4) == 4.0825
    assert out["odd"]["n"] == 1 and out["odd"]["median"] == 5.0 and out["odd"]["stddev"] is None


def test_histogram_edges(spark):
    long = spark.createDataFrame([("a", 0.0), ("a", 5.0), ("a", 10.0), ("b", 7.0), ("b", 7.0)],
                                 "measure string, value double")
    rows = {(r["measure"], r["bin"]): r["count"] for r in profile.equal_width_histogram(long).collect()}
    assert rows[("a", 1)] == 1 and rows[("a", 6)] == 1 and rows[("a", 10)] == 1
    assert rows[("b", 1)] == 2 and sum(v for (m, _), v in rows.items() if m == "b") == 2


def test_dense_buckets(spark):
    times = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 10),), (dt.datetime(2024, 1, 1, 0, 59),),
                                   (dt.datetime(2024, 1, 1, 2, 0),), (None,)], "t timestamp")
    out = profile.dense_buckets(times, "t", "hour", 3600, "hour", {"posts": F.count(F.lit(1))}).orderBy("hour")
    assert [r["posts"] for r in out.collect()] == [2, 0, 1]


def test_routing(spark):
    df = spark.createDataFrame([(1, "trump and biden"), (2, "Trump"), (3, "trumpet"), (4, None)], "status_id long, text string")
    routed = sorted((r["status_id"], r["topic"]) for r in routing.route(df, ["trump", "biden"]).collect())
    assert routed == [(1, "biden"), (1, "trump"), (3, "trump")]
    tracked = sorted(r["status_id"] for r in routing.track(df, ["TRUMP"]).collect())
    assert tracked == [1, 2]


def test_many_keywords_route_like_few(spark, monkeypatch):
    texts = ["k17 and k170 in K18", "nothing", "", None, "k9999k1", "épée k42"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    keywords = [f"k{i}" for i in range(10_000)] + ["", "épée", "k17", "K18"]
    for sensitive in (True, False):
        many = routing.route(df, keywords, sensitive)
        near = [k for k in keywords if any(k.lower() in (t or "").lower() for t in texts)]
        few = routing.route(df, near, sensitive)
        assert len(near) <= routing.FEW_KEYWORDS
        assert sorted(map(tuple, many.select("id", "topic").collect())) == sorted(map(tuple, few.select("id", "topic").collect()))
    assert [r.id for r in routing.track(df, keywords).orderBy("id").collect()] == [0, 5]


def test_medians_of_many_distinct_values(spark):
    """Brackets around the middle hold several values of each measure, ties and negative ones included."""
    rows = [(m, float((i * 7919) % 100_003 - 50_000) / d) for m, d, n in (("a", 1, 100_001), ("b", 3, 50_000), ("c", 1e6, 7)) for i in range(n)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["measure", "value"]))
    got = {r["measure"]: r["median"] for r in profile.summary(df).collect()}
    assert got == {m: statistics.median(v for k, v in rows if k == m) for m in "abc"}


def test_numbering_is_gap_free(spark):
    rows = [("a" if i % 3 else "b", i // 2, i) for i in range(500)]
    df = spark.createDataFrame(rows, "topic string, t long, status_id long").repartition(7)
    out = ordering.number_within(df, "topic", ["t", "status_id"]).collect()
    for topic in ("a", "b"):
        got = sorted((r["t"], r["status_id"], r["seq"]) for r in out if r["topic"] == topic)
        assert [s for _, _, s in got] == list(range(1, len(got) + 1))


def test_document_round_trip(spark):
    # Made-up text with a quote, a backslash, a newline and a non-breaking space.
    content = 'he said "hi" \\ back\nnext line'
    wire = spark.createDataFrame([("t", 1, 9, "n", "s", None, content, dt.datetime(2024, 1, 1, 0, 0, 0, 123000))],
                                 "topic string, seq long, status_id long, name string, screename string, "
                                 "location string, tweet_content string, tweet_time timestamp")
    docs = routing.document_json(routing.documents(wire))
    back = archive.decode_documents(docs).first()
    assert back["content"] == content and back["location"] is None and back["corrupt_record"] is None
    assert back["date"] == "2024-01-01T00:00:00.123Z"


def test_decode_documents(spark):
    # Made-up documents, some deliberately broken, to exercise the decoder.
    docs = spark.createDataFrame([
        ('{"username": "a", "content": "null", "location": "null", "date": "1"}',),
        ("{'username': 'b', 'content': \"it's\", 'location': 'x', 'date': '2'}",),
        ('{"username": "c", "content": "broken "quote"", "location": "x", "date": "3"}',),
        ('[1, 2]',),
        ('{"username": "d", "content": "raw\ncontrol"}',),
    ], "doc string")
    rows = archive.decode_documents(docs).collect()
    assert rows[0]["content"] == "null" and rows[0]["corrupt_record"] is None
    assert rows[1]["content"] == "it's"
    assert [r["corrupt_record"] is not None for r in rows] == [False, False, True, True, True]
    assert rows[2]["username"] is None


def test_running_sums_match_a_serial_scan(spark):
    rows = [(i, i % 7, 1 if i % 3 else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, a long, b long").repartition(5)
    out = sorted(ordering.running_sums(df, ["k"], ["a", "b"]).collect())
    ca = cb = 0
    for r in out:
        ca, cb = ca + r["a"], cb + r["b"]
        assert (r["cum_a"], r["cum_b"]) == (ca, cb)


def test_heavy_hitter_bounds(spark):
    import random

    rng = random.Random(7)
    # Zipf-like made-up tags: a few frequent ones and a long tail.
    values = [f"t{min(int(rng.paretovariate(1.1)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "tag string").repartition(6)
    k, top = 50, 10
    got = {r["tag"]: r["count"] for r in profile.heavy_hitters(df, "tag", top, k).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    slack = len(values) / (k + 1)
    tenth = sorted(exact.values(), reverse=True)[top - 1]
    assert len(got) == top
    for tag, est in got.items():
        assert exact[tag] <= est <= exact[tag] + slack
        assert exact[tag] >= tenth - slack


def test_large_lexicon_falls_back_to_a_join(spark):
    from postlens.operators.lookup import LITERAL_LIMIT

    # A made-up lexicon one word larger than the inlining bound.
    filler = spark.range(LITERAL_LIMIT).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"),
                                               F.lit(0.5).alias("valence"))
    lex = filler.unionByName(spark.createDataFrame([("liar", -2.5)], "word string, valence double"))
    edges = spark.createDataFrame([(1, 0, "liar", "nsubj", "vantor"), (1, 1, "w7", "nsubj", "pellam")],
                                  "post_id long, pos int, governor string, relation string, dependent string")
    scores = {r["post_id"]: r for r in sentiment.subject_scores_wide(edges, lex, ["vantor", "pellam"]).collect()}
    assert scores[1]["vantor_sentiment"] == -0.5423
    assert scores[1]["pellam_sentiment"] == round(0.5 / (0.25 + 15) ** 0.5, 4)
