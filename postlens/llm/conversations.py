"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Each turn is kept (K), given another role (R) or deleted
(D), and turns without text may be inserted (I).  These letters in order are the audit.

The cheapest repair is a shortest path whose nodes are (turns read, last role) and
whose edges are one turn's edit after up to two insertions; more insertions come back
to a role that fewer reach.  An edge's weight is one integer: its high digits are the
cost, and below them every turn has a fixed number of byte digits for its letters,
padded with zeros at the end.  The smallest sum is therefore the cheapest repair and,
among equally cheap ones, the one whose audit comes first.

Conversations are numbered and solved in segments: a segment's shortest paths between
all roles are edges of the next level, so no task reads a long conversation's turns to
solve it.  Only writing a conversation out in order is one task's work; it streams.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.batches import bound_batches
from postlens.operators.ordering import number_within
from postlens.sources.tables import store_intermediate

SPACES = " \t\n\v\f\r"
NEW_LINE = "\n"
#: Last role: none yet, system, user, assistant; and the turns that may follow.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NONE, ASSISTANT)
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns per segment, and segments per segment of the next level.
TURNS, SEGMENTS = 512, 32

Edge = tuple[int, int, int, bytes]


def _insertions(role: int) -> list[tuple[int, int, bytes]]:
    """(last role, cost, letters) after no, one and two inserted turns."""
    out = [(role, 0, b"")]
    for n in (1, 2):
        last = out[-1][0]
        out.append((USER if last != USER else ASSISTANT, n * INSERT, b"I" * n))
    return out


@lru_cache(maxsize=None)
def turn_edges(initial: str, fault: str) -> list[Edge]:
    """(role before, role after, cost, letters) of every edit of one turn.

    ``fault``: 1 for a turn that must go, 2 for one that is cut off, 0 for neither.
    """
    edges = []
    for before in FOLLOWS:
        for role, cost, letters in _insertions(before):
            edges.append((before, role, cost + DELETE, letters + b"D"))
            if fault != "1":
                cost += CUT_OFF if fault == "2" else 0
                if initial in FOLLOWS[role]:
                    edges.append((before, FOLLOWS[role][initial], cost, letters + b"K"))
                edges += [(before, after, cost + REROLE, letters + b"R") for i, after in FOLLOWS[role].items() if i != "s"]
    return edges


#: Insertions after the last turn.
END = [(before, role, cost, letters) for before in FOLLOWS for role, cost, letters in _insertions(before)]


def shortest_paths(steps: list[list[Edge]], starts=tuple(FOLLOWS)) -> list[Edge]:
    """The smallest weight between each start and every role that all steps in a row lead to, as edges."""
    width = 8 * max((len(letters) for step in steps for *_, letters in step), default=0)
    high = width * len(steps)
    weighed = []
    for k, step in enumerate(steps, 1):
        low = high - width * k
        weighed.append([(a, b, (cost << high) + (int.from_bytes(letters) << (width - 8 * len(letters) + low))) for a, b, cost, letters in step])
    out = []
    for start in starts:
        best = {start: 0}
        for step in weighed:
            after: dict[int, int] = {}
            for a, b, weight in step:
                if a in best and (b not in after or best[a] + weight < after[b]):
                    after[b] = best[a] + weight
            best = after
        for role, weight in best.items():
            letters = (weight & ((1 << high) - 1)).to_bytes(high // 8).replace(b"\0", b"")
            out.append((start, role, weight >> high, letters))
    return out


def cheapest(paths: list[Edge]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, from a whole conversation's shortest paths."""
    ends = shortest_paths([paths, END], starts=(NONE,))
    cost, audit = min((cost, letters) for _, role, cost, letters in ends if role in COMPLETE)
    return cost, audit.decode()


@lru_cache(maxsize=20_000)
def _segment(codes: str) -> tuple:
    turns = [(codes[k], codes[k + 1]) for k in range(0, len(codes), 2)]
    paths = shortest_paths([turn_edges(*t) for t in turns])
    broken = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return codes[0], codes[-2], broken, paths


PATH = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("letters", pa.binary())])
SEGMENT = from_arrow_schema(pa.schema([("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()), ("paths", pa.list_(PATH))]))
CHOICE = from_arrow_schema(pa.schema([("cost", pa.int64()), ("audit", pa.string())]))


@F.pandas_udf(SEGMENT)
def _solve_turns(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_segment(c) for c in codes], columns=["first", "last", "illegal", "paths"])


@F.pandas_udf(SEGMENT)
def _solve_segments(parts: pd.Series) -> pd.DataFrame:
    rows = []
    for segments in parts:
        segments = sorted(segments, key=lambda s: s["segment"])
        broken = sum(s["illegal"] for s in segments) + sum(
            a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(segments, segments[1:]))
        steps = [[tuple(p[c] for c in ("before", "after", "cost", "letters")) for p in s["paths"]] for s in segments]
        rows.append((segments[0]["first"], segments[-1]["last"], broken, shortest_paths(steps)))
    return pd.DataFrame(rows, columns=["first", "last", "illegal", "paths"])


@F.pandas_udf(CHOICE)
def _choose(paths: pd.Series) -> pd.DataFrame:
    chosen = [cheapest([tuple(p[c] for c in ("before", "after", "cost", "letters")) for p in each]) for each in paths]
    return pd.DataFrame(chosen, columns=["cost", "audit"])


def _number(turns: DataFrame) -> DataFrame:
    """Turns by place from 1 in each conversation; ``c`` wraps its id, so that null ids form a conversation too."""
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select(F.struct("conv_id").alias("c"), "turn", text("role"), text("text"))
    return store_intermediate(number_within(rows, "c", [F.asc_nulls_first("turn"), "role", "text"], "place"), "turns")


def _reports(numbered: DataFrame) -> DataFrame:
    """(c, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation."""
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    rows = numbered.select("c", "place", "turn", "role", end.alias("end"), F.md5("text").alias("text"))
    # A place is unique, so a much repeated turn is no hot key of the join.
    firsts = rows.where("end != ''").groupBy("c", "role", "text").agg(F.min("place").alias("place")).select("c", "place", F.lit(True).alias("new"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    coded = rows.join(firsts, ["c", "place"], "left").select(
        "c", "place", "turn", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"))
    coded = coded.withColumn("code", F.concat("initial", F.when(F.col("fault") == "truncated", "2").when(F.col("fault").isNull(), "0").otherwise("1")))
    coded = store_intermediate(coded, "turn_codes")

    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "")
    segments = coded.groupBy("c", F.floor((F.col("place") - 1) / TURNS).alias("segment")).agg(in_order.alias("codes"))
    solved = segments.select("c", "segment", _solve_turns("codes").alias("s")).select("c", "segment", "s.*")
    count = -(-(coded.agg(F.max("place")).first()[0] or 0) // TURNS)
    while count > 1:
        parts = solved.groupBy("c", F.floor(F.col("segment") / SEGMENTS).alias("segment")).agg(
            F.collect_list(F.struct("segment", "first", "last", "illegal", "paths")).alias("parts"))
        solved = parts.select("c", "segment", _solve_segments("parts").alias("s")).select("c", "segment", "s.*")
        count = -(-count // SEGMENTS)

    number = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    counts = coded.groupBy("c").agg(gaps, *[number(f) for f in ("blank", "duplicate", "truncated")])
    chosen = solved.select("c", "illegal", _choose("paths").alias("r")).select("c", "illegal", "r.*")
    return counts.join(chosen, "c")


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
TURN = [("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]
REPAIRED = pa.schema([*TURN, *[(c, pa.int64()) for c in REPORT[:-1]], ("audit", pa.string())])
DIGEST = pa.schema([TURN[0], *[(c, pa.int64()) for c in REPORT[:-1]], ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _streamed(rows_of, schema: pa.Schema, size: int = 1000):
    """A function for ``mapInArrow``: ``rows_of`` gets all rows of a partition in order and makes new ones."""
    def run(batches):
        rows = rows_of(row for batch in batches for row in batch.to_pylist())
        while held := list(islice(rows, size)):
            yield pa.RecordBatch.from_pylist(held, schema=schema)
    return run


def _edit(rows):
    """Each conversation's report (place 0), then its turns as the report's audit changes them."""
    for conv_id, turns in groupby(rows, lambda r: r["conv_id"]):
        report = next(turns)
        yield report
        letters, place = iter(report["audit"]), 0
        # Pairs make an even number, so an odd one begins with the system's turn.
        shift = len(report["audit"].replace("D", "")) % 2

        def edited(letter: str, turn: dict | None = None) -> dict:
            role = turn["role"] if letter == "K" else ("user", "assistant")[(place - 1 - shift) % 2]
            return {"conv_id": conv_id, "place": place, "role": role, "text": turn["text"] if turn else ""}

        for turn in turns:
            while (letter := next(letters)) == "I":
                place += 1
                yield edited(letter)
            if letter != "D":
                place += 1
                yield edited(letter, turn)
        for letter in letters:
            place += 1
            yield edited(letter)


def _digest(rows):
    for _, turns in groupby(rows, lambda r: r["conv_id"]):
        report, digest = next(turns), hashlib.sha256()
        for turn in turns:
            digest.update(f"{'' if turn['place'] == 1 else NEW_LINE}{turn['role']}:{turn['text']}".encode())
        yield {c: report[c] for c in ["conv_id", *REPORT]} | {"repaired_sha256": digest.hexdigest()}


def _repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's report and repaired turns in order, each conversation in one partition."""
    bound_batches(turns.sparkSession)
    numbered = _number(turns)
    reports = _reports(numbered)
    if conversations is not None:
        every = conversations.select(F.struct("conv_id").alias("c")).distinct()
        reports = every.join(reports, "c", "full").fillna(0, REPORT[:-1]).fillna("", ["audit"])
    heads = reports.withColumn("place", F.lit(0).cast("long"))
    lines = heads.unionByName(numbered.select("c", "place", "role", "text"), allowMissingColumns=True)
    ordered = lines.repartition("c").sortWithinPartitions("c", "place").select(
        F.col("c.conv_id").cast("long").alias("conv_id"), *REPAIRED.names[1:])
    return ordered.mapInArrow(_streamed(_edit, REPAIRED), from_arrow_schema(REPAIRED))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of every repaired conversation by place from 1.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.  Turns are
    read by number (nulls first), then role and text.  Null roles and texts count as
    empty, and rows without a conv_id form one conversation.  A conversation of which
    nothing can be kept has no rows.
    """
    return _repair(turns).where("place > 0").select("conv_id", "place", "role", "text")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair, and a digest of the repaired turns.

    ``gaps`` counts the missing turn numbers between the lowest and the highest one.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no text,
    the role and text of an earlier turn, or an end without ``.``, ``!`` or ``?``.
    ``illegal`` counts neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` describe the repair; ``repaired_sha256`` is the hash of its ``role:text``
    lines.  Ids that only ``conversations`` (conv_id) holds get zeros and an empty audit.
    ``turns`` is read as in ``repaired_turns``.
    """
    return _repair(turns, conversations).mapInArrow(_streamed(_digest, DIGEST), from_arrow_schema(DIGEST))
