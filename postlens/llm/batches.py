"""Batches of whole texts between Spark and Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, rows: int = 500, size: int = 4 << 20) -> None:
    """Let batches have at most ``rows`` rows and about ``size`` bytes in this session.

    Documents are long, and a task holds several batches.  The settings change no
    result; smaller ones stay.
    """
    for setting, most in ((ROWS, rows), (BYTES, size)):
        now = int(str(spark.conf.get(setting)).rstrip("b"))
        if now <= 0 or now > most:
            spark.conf.set(setting, str(most))
