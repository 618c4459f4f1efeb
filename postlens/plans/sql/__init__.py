"""Reference SQL of the queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes the query's result over the input tables
registered as views under their own names.  Tests compare the Spark jobs
with these statements run on an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
