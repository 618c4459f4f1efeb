"""Jobs without reference SQL against plain-Python versions on the small tables."""

import re

from pyspark.sql import functions as F
from postlens.plans import enrichment, live
from postlens.sources.tables import read_table


def _english_stops(spark, d):
    return {r["word"] for r in read_table(spark, d, "stop_words").where("language = 'english'").collect()}


def test_purge_archived_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "index_docs").collect()
    cutoff = live.PURGE_CUTOFF.replace(tzinfo=None)
    archived = {(r["topic"], r["doc"]) for r in rows if r["indexed_at"] < cutoff}
    want = sorted((r["topic"], r["doc"], r["indexed_at"]) for r in rows if (r["topic"], r["doc"]) not in archived)
    got = sorted(tuple(r) for r in live.purge_archived(spark, tiny_dir).collect())
    assert got == want


def test_concat_and_scans_keep_every_row(spark, tiny_dir):
    docs = enrichment.parse_documents(spark, tiny_dir)
    n = docs.count()
    assert live.concat_tables(spark, tiny_dir).count() == n
    assert live.scan_all_topics(spark, tiny_dir).count() == n
    assert live.scan_index(spark, tiny_dir).count() == docs.where("topic = 'pellam'").count()
    hits = live.decode_hits(spark, tiny_dir)
    assert hits.count() == docs.where(F.col("corrupt_record").isNull()).count()
    assert hits.where(F.col("tweet_time").isNull()).count() == docs.where(
        F.col("corrupt_record").isNull() & ~F.col("date").rlike(r"^\d+$|^\d{4}-\d\d-\d\dT")).count()


def test_scan_topic_days_equals_a_filter_of_the_archive(spark, tiny_dir):
    full = live.write_archive(spark, tiny_dir).collect()
    want = sorted(tuple(r) for r in full if r["topic"] == "vantor" and r["day"] in live.ARCHIVE_DAYS)
    got = sorted(tuple(r) for r in live.scan_topic_days(spark, tiny_dir).collect())
    assert got == want and got


def test_partition_key_labels(spark, tiny_dir):
    for r in live.partition_key(spark, tiny_dir).collect():
        if r["day"] is None:
            assert r["label"] is None
        else:
            assert r["label"] == f"{r['topic']}/{r['day']:%m%d}"


def _polarity(t, lex):
    """Plain-Python statement of the polarity rules."""
    import math

    import regex

    from postlens.operators import polarity as P

    if t is None:
        return None
    marked = t
    for phrase in P.PHRASES:
        marked = regex.sub(rf"(?i)\b{phrase}\b", lambda m: m[0].replace(" ", "_"), marked)
    lex = lex | {k.replace(" ", "_"): v for k, v in P.PHRASES.items()}
    toks = regex.findall(r"[\p{L}\p{N}_']+", marked)
    low = [w.lower() for w in toks]
    caps = [w == w.upper() and w != w.lower() for w in toks]
    mixed = any(caps) and not all(caps)
    but = low.index("but") + 1 if "but" in low else 0
    vals = []
    for i, w in enumerate(low):
        v = lex.get(w)
        if v is None:
            vals.append(None)
            continue
        sign = (v > 0) - (v < 0)
        if mixed and caps[i]:
            v += sign * P.CAPS_INCREMENT
        negated = False
        for dist, damp in enumerate(P.BOOST_DAMPING, start=1):
            if i - dist < 0:
                continue
            prev = low[i - dist]
            if prev in P.INTENSIFIERS:
                v += sign * P.BOOST * damp
            elif prev in P.DAMPENERS:
                v -= sign * P.BOOST * damp
            negated = negated or prev in P.NEGATORS
        if negated:
            v *= P.NEGATION_SCALAR
        if but:
            v *= P.BUT_BEFORE if i + 1 < but else P.BUT_AFTER if i + 1 > but else 1.0
        vals.append(v)
    s = sum(v for v in vals if v is not None)
    asked = t.count("?")
    marks = min(P.MAX_EXCLAMATIONS, t.count("!")) * P.EXCLAMATION + (0.96 if asked > 3 else 0.18 * asked if asked > 1 else 0)
    s += ((s > 0) - (s < 0)) * marks
    pos = sum(v + 1 for v in vals if v is not None and v > 0)
    neg = sum(-v + 1 for v in vals if v is not None and v < 0)
    scored = sum(1 for v in vals if v is not None and v != 0)
    total = pos + neg + len(toks) - scored
    share = (lambda x: x / total) if total > 0 else (lambda x: 0.0)
    return share(neg), share(len(toks) - scored) if total > 0 else 1.0, share(pos), s / math.sqrt(s * s + 15)
