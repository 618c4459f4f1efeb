"""Session helpers and the command-line runner."""

import pytest

from postlens.run import main, resolve_job
from postlens.session import CLUSTER_SETTINGS, apply_cluster_settings, job_dir, shuffle_partitions_for


def test_shuffle_width_grows_with_input():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 2**40) == 200_000
    assert shuffle_partitions_for(1000 * 2**30) == 4000


def test_cluster_settings_apply(spark):
    keep = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    keep["spark.sql.shuffle.partitions"] = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply_cluster_settings(spark, 10 * 2**30)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        for k, v in keep.items():
            if v is not None:
                spark.conf.set(k, v)


def test_job_dirs_are_fresh(spark):
    assert job_dir(spark, "x") != job_dir(spark, "x")


def test_runner_resolves_jobs(spark, tiny_dir, tmp_path):
    assert resolve_job("explore.top_words").__name__ == "top_words"
    with pytest.raises(SystemExit):
        resolve_job("explore._by_id")
    with pytest.raises(SystemExit):
        resolve_job("top_words")
    main(["explore.top_words", tiny_dir, str(tmp_path / "out"), "--local"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30
