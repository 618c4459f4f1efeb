"""Plan properties: native expressions only, pruned scans, partition-independent results."""

from postlens.plans import enrichment, explore


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_no_python(spark, tiny_dir):
    plan = _plan(enrichment.located_sentiment(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_scan_reads_two_columns(spark, tiny_dir):
    plan = _plan(enrichment.located_sentiment(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "raw_posts" in line][0]
    assert "ReadSchema: struct<id:bigint,user:struct<location:string>>" in scan


def test_results_ignore_partitioning(spark, tiny_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(explore.word_counts(spark, tiny_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(explore.word_counts(spark, tiny_dir).collect())
    assert a == b
