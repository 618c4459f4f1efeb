"""Run one job from the command line and store its result.

    spark-submit --py-files postlens.zip postlens/run.py enrichment.state_sentiment /data/tables /data/out
    python -m postlens.run explore.top_words /data/tables /tmp/top_words --local

The job is named ``<module>.<function>`` inside ``postlens.plans``; every
such function takes ``(spark, tables_dir)``.  The result is written as
Parquet (or ``--format``) with overwrite.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from postlens.session import apply_cluster_settings, local_session


def resolve_job(name: str):
    """The plan function ``<module>.<function>`` of ``postlens.plans``."""
    module_name, _, func_name = name.partition(".")
    if not module_name or not func_name or func_name.startswith("_"):
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"postlens.plans.{module_name}")
    job = getattr(module, func_name, None)
    if not callable(job):
        raise SystemExit(f"no job {func_name!r} in postlens.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in postlens.plans")
    parser.add_argument("tables_dir", help="folder holding one Parquet dataset per input table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    job = resolve_job(args.job)
    if args.local:
        spark = local_session("postlens-run")
    else:
        spark = SparkSession.builder.appName(f"postlens-{args.job}").getOrCreate()
        apply_cluster_settings(spark)
    job(spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
