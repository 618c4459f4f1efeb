"""Allow and block rules for urls, looked up in a trie of reversed host labels and path segments.

A rule is a host and a path, like ``example.net/en/``.  It fits its host, all
subdomains, and every path that starts with the rule's.  Of the rules that fit,
the one with the most host labels wins, then the one with the longest path.  The
rules are an argument in memory, so the trie that tasks receive is as small.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Node:
    """A host label or a path segment; ``rests`` holds rules by the part after their last full segment."""

    labels: dict[str, "Node"] = field(default_factory=dict)
    segments: dict[str, "Node"] = field(default_factory=dict)
    rests: dict[str, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """A trie of (verdict, rule) entries; a rule without ``/`` fits every path that has one."""
    root = Node()
    for verdict, rule in rules:
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *full, rest = path.split("/")
        for segment in full:
            node = node.segments.setdefault(segment, Node())
        node.rests[rest] = verdict, rule
    return root


def _by_path(node: Node, path: str) -> tuple[str, str] | None:
    """The entry below a host's node with the longest path that ``path`` starts with."""
    best = None
    if not path.startswith("/"):
        return None
    for segment in path[1:].split("/"):
        fitting = [rest for rest in node.rests if segment.startswith(rest)]
        if fitting:
            best = node.rests[max(fitting, key=len)]
        node = node.segments.get(segment)
        if node is None:
            break
    return best


def find_rule(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """(verdict, rule) of the longest rule that fits, or None."""
    best, node = None, root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        if node.rests or node.segments:
            best = _by_path(node, path) or best
    return best


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table with a ``url``.

    Without a fitting rule, ``rule`` is null and the verdict is ``otherwise``;
    that holds for null urls and for those without ``://`` too.  Existing columns
    of these names are replaced, all others pass through, and so do all rows.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("verdict string, rule string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [find_rule(trie.value, h, p) or (otherwise, None) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["verdict", "rule"])

    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("_found", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")
