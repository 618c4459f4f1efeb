"""Whole jobs.  Each public function takes ``(spark, tables_dir)`` and returns a DataFrame."""
