"""Conversation repair against a plain search over all repairs; every turn is made up for these tests."""

import hashlib
import random
from itertools import product

import pytest

from postlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
RNG = random.Random(4)


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(conversations.SPACES)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def valid(roles):
    initials = "".join(r[:1] or "-" for r in roles)
    pairs = initials[1:] if initials[:1] == "s" else initials
    return not initials or bool(pairs) and pairs == "ua" * (len(pairs) // 2)


def plain_repair(rows):
    """All edits of few turns, with up to one insertion at each place."""
    best = None
    for edits in product(*[["D"] if f in ("blank", "duplicate") else ["K", "R", "D"] for f in faults(rows)]):
        for gaps in product([0, 1], repeat=len(rows) + 1):
            audit = "".join("I" * g + e for g, e in zip(gaps, [*edits, ""]))
            left = iter(zip(rows, faults(rows)))
            kept, cost = [], 0
            for letter in audit:
                if letter == "I":
                    kept.append((None, ""))
                    cost += 5
                    continue
                (_, role, text), fault = next(left)
                cost += {"K": 0, "R": 1, "D": 2}[letter] + 5 * (letter != "D" and fault == "truncated")
                if letter != "D":
                    kept.append((role if letter == "K" else None, text))
            shift = len(kept) % 2
            roles = [r if r is not None else ("user", "assistant")[(k - shift) % 2] for k, (r, _) in enumerate(kept)]
            if valid(roles) and not (shift and kept[0][0] is None) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, [f"{r}:{t}" for r, (_, t) in zip(roles, kept)]
    return best


def made_up(n):
    roles, texts = ["user", "assistant", "system", "", "usher", None], ["Hi.", "Yes!", "no end", " \n", "Ça va ?\t", "", None, "Why?"]
    return [(RNG.choice([None, 0, 1, 2, 3, 7]), RNG.choice(roles[:3] * 4 + roles), RNG.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("turns, segments", [(512, 32), (2, 2)])
def test_cheapest_repair(spark, monkeypatch, turns, segments):
    monkeypatch.setattr(conversations, "TURNS", turns)
    monkeypatch.setattr(conversations, "SEGMENTS", segments)
    rows = {i: made_up(1 + i % 6) for i in range(40)} | {None: made_up(3)}
    table = spark.createDataFrame([(i, *r, "x") for i, g in rows.items() for r in g], SCHEMA).repartition(3)
    also = spark.createDataFrame([(1,), (99,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair_reports(table, also).collect()}
    assert set(found) == {*rows, 99}
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    texts = {}
    for r in conversations.repaired_turns(table).orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i, group in rows.items():
        group = sorted(((t, r or "", x or "") for t, r, x in group), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        cost, audit, lines = plain_repair(group)
        r = found[i]
        assert (r.cost, r.audit) == (cost, audit)
        assert texts.get(i, []) == lines and r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults(group).count(f) for f in ("blank", "duplicate", "truncated")]
        known = {t for t, *_ in group if t is not None}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:]))


def test_insertions_when_other_edits_are_dear(monkeypatch):
    monkeypatch.setattr(conversations, "DELETE", 50)
    monkeypatch.setattr(conversations, "REROLE", 50)
    conversations.turn_edges.cache_clear()
    paths = conversations.shortest_paths([conversations.turn_edges(i, "0") for i in "su"])
    assert conversations.cheapest(paths) == (5, "KKI")
    conversations.turn_edges.cache_clear()


def test_long_conversation(spark):
    turns = [(5, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3001)]
    report = conversations.repair_reports(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (report.cost, report.audit) == (2, "K" * 3000 + "D")


def test_no_conversations(spark):
    assert conversations.repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
