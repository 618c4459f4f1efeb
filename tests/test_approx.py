"""Approximate profiles stay within their stated bounds of the exact ones."""

from pyspark.sql import functions as F

from postlens.plans import explore


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    exact = explore.distinct_counts(spark, sf_dir).first()
    est = explore.approx_distinct_counts(spark, sf_dir).first()
    for c in ("posts", "users", "clients"):
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c], c


def test_quantiles_within_rank_error(spark, sf_dir):
    vals = explore._measures(spark, sf_dir).where(F.col("value").isNotNull())
    by_measure = {}
    for r in vals.collect():
        by_measure.setdefault(r["measure"], []).append(r["value"])
    for r in explore.approx_numeric_summary(spark, sf_dir).collect():
        xs = sorted(by_measure[r["measure"]])
        n = len(xs)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
            v = r[col]
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["measure"], col)


def test_top_hashtag_estimates(spark, sf_dir):
    exact = {r["tag"]: r["count"] for r in explore.hashtag_counts(spark, sf_dir).where("source = 'text'").collect()}
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = explore.approx_top_hashtags(spark, sf_dir).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert exact[r["tag"]] <= r["count"] <= exact[r["tag"]] + 0.005 * total
        assert exact[r["tag"]] >= twentieth - 0.005 * total
