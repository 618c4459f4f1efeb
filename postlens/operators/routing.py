"""Keyword tracking, topic routing, per-topic numbering and record shapes.

All functions work on batch and streaming DataFrames alike; numbering
(``postlens.operators.ordering``) needs a batch or a micro-batch inside
``foreachBatch``.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import iso_millis_utc, truncate_millis
from postlens.functions.text import lower_word_tokens

KEYWORDS = ["virus", "vantor", "pellam"]
ROUTE_COLUMNS = ["topic", "status_id", "received_at", "created_at", "text", "screen_name", "user_name",
                 "user_location"]
WIRE_COLUMNS = ["topic", "seq", "status_id", "name", "screename", "location", "tweet_content", "tweet_time"]
# Location sent on the wire when the author has none.
NO_LOCATION = "none"
# Up to this many keywords are looked for one by one.
FEW_KEYWORDS = 100


def track(statuses: DataFrame, keywords: list[str], text_col: str = "text") -> DataFrame:
    """Statuses with a whole-term keyword match, ignoring case; NULL text dropped."""
    terms = sorted({k.lower() for k in keywords})
    toks = lower_word_tokens(F.col(text_col))
    return statuses.where(F.col(text_col).isNotNull() & F.exists(toks, lambda t: t.isin(terms)))


@lru_cache(maxsize=4)
def _automaton(keywords: tuple[str, ...]):
    """An automaton that finds all keywords in one pass over a text; each carries its places in the list."""
    import ahocorasick

    places: dict[str, list[int]] = {}
    for i, k in enumerate(keywords):
        places.setdefault(k, []).append(i)
    always, automaton = places.pop("", []), ahocorasick.Automaton()
    for k, found in places.items():
        automaton.add_word(k, found)
    automaton.make_automaton()
    return automaton, always


def _contained(text: Column, keywords: tuple[str, ...]) -> Column:
    """The keywords that a text contains, in the order of the list, at a cost that doesn't grow with their number."""
    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        automaton, always = _automaton(keywords)
        search = lambda t: {i for _, found in automaton.iter(t) for i in found}.union(always)
        return pd.Series([[keywords[i] for i in sorted(search(t))] if t is not None else [] for t in texts], dtype=object)

    return find(text)


def route(statuses: DataFrame, keywords: list[str], case_sensitive: bool = True,
          text_col: str = "text") -> DataFrame:
    """One row per status and keyword whose text contains the keyword (substring)."""
    text = F.col(text_col) if case_sensitive else F.lower(F.col(text_col))
    keywords = [k if case_sensitive else k.lower() for k in keywords]
    if len(keywords) > FEW_KEYWORDS:
        topics = _contained(text, tuple(keywords))
    else:
        topics = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.coalesce(F.contains(text, k), F.lit(False)))
    return statuses.select(F.explode(topics).alias("topic"), *[c for c in statuses.columns])


def wire_records(sequenced: DataFrame) -> DataFrame:
    """The fixed wire record: names, location ('none' when missing), text, time in ms."""
    return sequenced.select(
        "topic", "seq", "status_id",
        F.col("user_name").alias("name"),
        F.col("screen_name").alias("screename"),
        F.coalesce(F.col("user_location"), F.lit(NO_LOCATION)).alias("location"),
        F.col("text").alias("tweet_content"),
        truncate_millis("created_at").alias("tweet_time"),
    )


def documents(wire: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Search-document fields of wire records, with the source id kept."""
    return wire.select(
        "topic",
        *(["seq"] if keep_seq else []),
        F.col("status_id").alias("id"),
        F.col("screename").alias("username"),
        F.col("tweet_content").alias("content"),
        "location",
        iso_millis_utc("tweet_time").alias("date"),
    )


def document_json(docs: DataFrame) -> DataFrame:
    """``topic, doc``: each document as JSON text (NULL values written as JSON null)."""
    body = F.struct("username", "content", "location", "date", "id")
    return docs.select("topic", F.to_json(body, {"ignoreNullFields": "false"}).alias("doc"))


def message_value(wire: DataFrame) -> Column:
    """Encoded message of a wire record.

    ``id`` is the topic sequence number, as on the wire; the source status id
    travels beside it so that consumers can key documents by it.
    """
    body = F.struct("name", "screename", "location", F.col("seq").alias("id"), "tweet_content",
                    iso_millis_utc("tweet_time").alias("tweet_time"), "status_id")
    return F.to_json(body, {"ignoreNullFields": "false"})
