"""Spark-native analytics for social-media posts.

The package turns post archives, live status streams and exported search
documents into enriched tables: language, US state and per-subject sentiment;
exploration profiles; keyword rankings; and influence models.  Every job is a
DataFrame plan that Spark partitions and shuffles; lookup tables (gazetteers,
stop lists, sentiment lexicons) are inputs, never hard-coded data.

Layout:

* ``postlens.functions`` - Column -> Column expressions (tokens, tags, dates).
* ``postlens.operators`` - DataFrame -> DataFrame building blocks.
* ``postlens.sources`` - readers and writers for archives and documents.
* ``postlens.plans`` - whole jobs taking ``(spark, tables_dir)``.
* ``postlens.streaming`` - Structured Streaming jobs with checkpoints.
* ``postlens.schemas`` - declared schemas of the post shapes.
* ``postlens.session`` - sessions, cluster settings and the shared job folder.
* ``postlens.run`` - command-line runner for any job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
