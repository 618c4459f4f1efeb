"""Influence models beat constant predictors; metrics follow from the prediction rows."""

import pytest
from pyspark.sql import functions as F

from postlens.plans import influence


@pytest.fixture(scope="module")
def rows(spark, sf_dir):
    return influence.influence_features(spark, sf_dir).persist()


def test_split_depends_only_on_id(spark, rows):
    a = {r["id"]: r["split"] for r in influence.with_split(rows, 0.33).collect()}
    b = {r["id"]: r["split"] for r in influence.with_split(rows.repartition(5, "label"), 0.33).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.33) < 0.03


def test_regressions_beat_the_mean(spark, rows):
    preds = influence.fit_regressions(rows)
    metrics = {r["model"]: r for r in influence.regression_metrics_of(preds).collect()}
    train = influence.with_split(rows, influence.REGRESSION_TEST_SHARE).where(F.col("split") == "train")
    lo, hi = train.agg(F.min("influence"), F.max("influence")).first()
    for name, p in preds.items():
        assert metrics[name]["r2"] > 0, name
        got = p.agg(F.min("prediction"), F.max("prediction")).first()
        assert lo - 1e-9 <= got[0] and got[1] <= hi + 1e-9


def test_metrics_formula(spark):
    p = spark.createDataFrame([(1, 1.0, 1.5), (2, 2.0, 2.0), (3, 3.0, 2.5)], "id long, influence double, prediction double")
    m = influence.regression_metrics_of({"x": p}).first()
    assert m["n"] == 3 and abs(m["r2"] - 0.75) < 1e-12 and abs(m["rmse"] - (0.5 / 3) ** 0.5) < 1e-12
    flat = spark.createDataFrame([(1, 1.0, 1.0)], "id long, influence double, prediction double")
    assert influence.regression_metrics_of({"x": flat}).first()["r2"] is None


def test_classifier_beats_majority(spark, rows):
    pred = influence.fit_classifier(rows)
    train = influence.with_split(rows, influence.CLASSIFICATION_TEST_SHARE).where(F.col("split") == "train")
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    cm = influence.confusion_of(pred).first()
    base = pred.where(F.col("label") == majority).count() / pred.count()
    assert cm["accuracy"] >= base - 1e-12
    assert cm["tn"] + cm["fp"] + cm["fn"] + cm["tp"] == pred.count()
    assert pred.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_roc_points(spark):
    pred = spark.createDataFrame([(1, 1, 0.9), (2, 0, 0.9), (3, 1, 0.4), (4, 0, 0.1)],
                                 "id long, label int, probability double")
    pts = [(r["threshold"], r["fpr"], r["tpr"]) for r in influence.roc_of(pred).orderBy("ord").collect()]
    assert pts == [(None, 0.0, 0.0), (0.9, 0.5, 0.5), (0.4, 0.5, 1.0), (0.1, 1.0, 1.0)]


def test_minmax_constant_column(spark):
    df = spark.createDataFrame([(1, 7, 0), (2, 7, 5), (3, 7, 10)], "id long, retweet_count long, favorite_count long")
    out = {r["id"]: r for r in influence.normalised(df).collect()}
    assert out[1]["retweets_norm"] is None and out[2]["favorite_norm"] == 0.5 and out[3]["favorite_norm"] == 1.0
