"""Every operator against a plain version of its rule, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import hashing, jaccard, licenses, lines, mixing, near_vectors, pieces, token_files, top_k, toxicity, urls
from postlens.operators.graph import connected_components

DOCS = "doc_id long, text string, source string, extra int"
SPACED = r"[^\x20\x09-\x0D]+"
RNG = random.Random(5)
WORDS = ["alpha", "Beta", "gamma", "délta", "epsilon", "ZETA", "eta", "theta", "iota", "kappa,", "lambda.", "中文"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(n, rng=RNG):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(n))


def changed(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[RNG.randrange(len(words))] = f"new{RNG.randint(0, 10**6)}"
    return " ".join(words)


def odd_texts():
    """Null, empty, blank, short, repeated and very long texts."""
    base = prose(60)
    long = prose(40_000)
    return [None, "", " \n\t ", "one", "one", "One", "one two", "a b c", base, base, changed(base, 1), changed(base, 2), changed(base, 25),
            base.upper(), base + "\u00a0x", long, changed(long, 50), "x\x00y 🙂 ▁ <s> <|endoftext|>  z", *[prose(RNG.randint(1, 40)) for _ in range(30)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, 2), (3, 2), (5, 5), (9, 4), (200, 100)] + [(7, 1000 + i) for i in range(300)]
    nodes = {n for link in links for n in link}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(nodes, links)
    assert found == {n: c for n, c in want.items() if n != 5}


@pytest.mark.parametrize("words, percent, long_list, block", [(3, 90, 64, 2_000_000), (5, 80, 2, 2_000_000), (3, 60, 3, 300)])
def test_near_duplicates(docs, words, percent, long_list, block):
    sets = {}
    for r in docs.collect():
        w = re.findall(SPACED, lower(r.text))
        sets[r.doc_id] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = jaccard.near_duplicates(docs, words, percent, long_list, block).collect()
    assert len(links) > 3 and len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_large_group_of_near_copies(spark):
    base = prose(100)
    texts = [changed(base, RNG.randint(1, 4)) for _ in range(300)]
    found = jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 80, 16, 5_000).collect()
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (lower(t).split() for t in texts)]
    links = [(a, b) for a in range(300) for b in range(a + 1, 300) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = {}
    for a in range(300):
        want[a] = a
    changed_ = True
    while changed_:
        changed_ = False
        for a, b in links:
            low = min(want[a], want[b])
            if want[a] != low or want[b] != low:
                want[a] = want[b] = low
                changed_ = True
    assert {r.doc_id: r.component_id for r in found} == want


def test_passages_of_lines_that_earlier_documents_hold_one_by_one(spark):
    lines_ = [prose(15) for _ in range(4)]
    order = [prose(3) for _ in range(12)]
    rows = [*((i, f"{line}\n{prose(5)}") for i, line in enumerate(lines_)), (10, "\n".join([prose(5), *lines_])), (11, "\n".join([*lines_, "own"])),
            # The short lines keep their order, so an alignment leaves out the passage that moved across them.
            (20, "\n".join([*order, *lines_])), (21, "\n".join([*lines_, *(f"{x}\n{prose(4)}" for x in order)]))]
    got = {r.doc_id: r for r in lines.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()}
    assert {i: r.cut_lines for i, r in got.items()} == {0: 0, 1: 0, 2: 0, 3: 0, 10: 0, 11: 4, 20: 4, 21: 4}
    assert got[11].text == "own"
    key = lambda text: (np.arange(len(text.split())), np.array([zlib.crc32(w.encode()) for w in text.split()], np.uint64))
    assert lines.common_blocks(key(rows[6][1]), key(rows[7][1]), 40).tolist() == [[0, 60]]


def test_shared_passages(spark):
    passage = [prose(25), prose(30)]
    other = prose(45)
    rows = [(1, "\n".join(["first", *passage, "end"])), (2, "\n".join([prose(9), passage[0], "", passage[1] + "  ", "tail"])),
            (3, "\n".join([other, "x", *passage])), (4, "\n".join([*passage, other, "y", *passage])), (5, "\n".join(["first", "end"])),
            (6, None), (7, ""), (8, other), (8, other), (None, "first\nend")]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, cut string")
    found = lines.remove_shared_passages(table, 40)
    assert found.columns == ["doc_id", "text", "cut", "cut_lines"]
    got = sorted(((r.doc_id or 0, r.text, r.cut_lines) for r in found.collect()), key=str)
    second = rows[1][1].split("\n")
    want = [(0, "first\nend", 0), (1, rows[0][1], 0), (2, "\n".join([second[0], "", "tail"]), 2), (3, other + "\nx", 2), (4, "y", 5),
            (5, rows[4][1], 0), (6, None, 0), (7, "", 0), (8, "", 1), (8, "", 1)]
    assert got == sorted(want, key=str)


def test_passages_inside_lines(spark):
    passage = [prose(22), prose(23)]
    rows = [(1, f"start {passage[0]} {passage[1]} end"), (2, f"before {passage[0]} {passage[1]} after"), (3, f"x\ny {passage[0]}\n{passage[1]} z\nlast"),
            (4, " ".join(f"{passage[0]} {passage[1]}".split()[3:43])), (5, " ".join(f"{passage[0]} {passage[1]}".split()[3:42])),
            # Documents 6 and 7 share 43 words, of which document 1 holds only 23.
            (6, f"six {passage[1]} {(more := prose(20))} six"), (7, f"seven {passage[1]} {more} seven")]
    got = {r.doc_id: (r.text, r.cut_lines) for r in lines.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("before after", 1), 3: ("x\ny\nz\nlast", 2), 4: ("", 1), 5: (rows[4][1], 0),
                   6: (rows[5][1], 0), 7: ("seven seven", 1)}


def test_passages_with_other_white_space(spark):
    passage = [prose(25), prose(30)]
    rows = [(1, "\n".join(["one", *passage])), (2, "\r\n".join(["two", *passage, "end"])), (3, "\n".join(["three", *passage]).replace(" ", "\t"))]
    got = {r.doc_id: (r.text, r.cut_lines) for r in lines.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("two\r\nend", 2), 3: ("three", 2)}


def test_passages_equal_a_search_of_all_runs(spark):
    parts = [prose(RNG.randint(5, 70)) for _ in range(12)]
    rows = [(i, RNG.choice([" ", "\n"]).join(RNG.choice(parts) if RNG.random() < 0.6 else prose(RNG.randint(1, 30)) for _ in range(RNG.randint(1, 8)))) for i in range(60)]
    got = {r.doc_id: r.text for r in lines.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()}
    seen = set()
    for i, text in rows:
        words = text.split()
        held = [tuple(words[k:k + 20]) for k in range(len(words) - 19)]
        gone = {k + j for k, run in enumerate(held) if run in seen for j in range(20)}
        assert got[i].split() == [w for k, w in enumerate(words) if k not in gone]
        seen.update(held)


def test_patience_alignment():
    assert lines.align(list("abcde"), list("xbcye")) == [(1, 1), (2, 2), (4, 4)]
    assert lines.align([], ["a"]) == []
    for _ in range(200):
        a, b = ([RNG.choice("abcdef") for _ in range(RNG.randint(0, 12))] for _ in range(2))
        pairs = lines.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert bool(pairs) == bool(set(a) & set(b))


def test_mix(docs):
    rows = mixing.mix_sources(docs, range_rows=5).collect()
    again = mixing.mix_sources(docs.repartition(7), range_rows=5).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    size = {r.doc_id: len(re.findall(SPACED, r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == size
    total = {}
    for r in rows:
        total.setdefault(r.source, []).append(r)
        assert 0 <= r.taken <= 2 * r["size"]
    target = {s: g[0].target for s, g in total.items()}
    weight = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    source_size = {s: sum(r["size"] for r in g) for s, g in total.items()}
    left, want, open_ = 1.5 * sum(size.values()), {}, set(weight)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 2 * source_size[s]}
        if not above:
            break
        want |= {s: 2 * source_size[s] for s in above}
        left -= sum(2 * source_size[s] for s in above)
        open_ -= above
    want |= share
    assert target == pytest.approx(want)
    assert {s: sum(r.taken for r in g) for s, g in total.items()} == pytest.approx(want, abs=1)


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "plain words here" if i % 2 else "#$% ||| ##1", "a") for i in range(4000)] + [(i, "word " * 3, "b") for i in range(4000, 8000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1, 1), epochs=0.5)
    share = {r.good: r.share for r in mixed.where("source = 'a'").groupBy((F.col("doc_id") % 2).alias("good")).agg(F.avg(F.col("taken") / 3).alias("share")).collect()}
    assert share[1] > 2 * share[0] > 0


def library_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_piece_ids_equal_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=library_file("piece_bpe_32k.model"))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.piece_digests(docs, library_file("piece_bpe_32k.model")).collect():
        ids = library.encode(text[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    for r in pieces.with_pieces(docs, library_file("piece_bpe_32k.model")).collect():
        assert r.ids == library.encode(text[r.doc_id]) and r.extra == 1


def test_piece_table_on_random_text():
    import sentencepiece

    model = pieces.read_model(library_file("piece_bpe_32k.model"))
    encoder, library = pieces.PieceEncoder(model, keep=50), sentencepiece.SentencePieceProcessor(model_proto=model)
    symbols = [*"abcdeinorst   \n\t▁éß01.,'中🙂\x00 ", "the ", "tion", "<0x0A>", "    "]
    for _ in range(3000):
        text = "".join(RNG.choice(symbols) for _ in range(RNG.randint(0, 30)))
        assert encoder.encode(text) == ",".join(map(str, library.encode(text))), text


def test_token_files(spark, docs, tmp_path):
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(library_file("word_bpe_49k.json"))
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, library_file("word_bpe_49k.json"), folder, end_id=1, docs_per_file=11)
    found = token_files.token_checksums(token_files.read_token_files(spark, folder)).orderBy("doc_id").collect()
    start = 0
    for r, d in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*library.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(r) == (d.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) > 2
    for f in files:
        ids = pq.read_table(f, columns=["doc_id"])["doc_id"].to_pylist()
        assert ids == sorted(ids)
        group = pq.ParquetFile(f).metadata.row_group(0)
        column = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert column["doc_id"].has_column_index and "DELTA_BINARY_PACKED" in column["doc_id"].encodings
        assert "RLE_DICTIONARY" in column["tokens"].encodings


def test_word_tokenizer_on_random_text():
    from tokenizers import Tokenizer

    with open(library_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = token_files.WordTokenizer(f.read(), keep=40)
    symbols = [*"abcdeinorstABΣσİ   \n\t'éñ\u0301\u030812.,&中🙂\x1c\x85\u00a0\u3000", "<|endoftext|>", "'s", " 'll", "  ", ".,", ")."]
    for _ in range(300):
        texts = ["".join(RNG.choice(symbols) for _ in range(RNG.randint(0, 25))) for _ in range(20)]
        for first, data, offsets in hashing.slices(pa.array(texts)):
            ids, begin = tokenizer.encode(data, offsets)
            for text, a, b in zip(texts[first:], begin, begin[1:]):
                assert ids[a:b].tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids, text


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "example.com/d"), ("allow", "a.example.com")]


def test_url_rules(spark):
    hosts = ["net", "example.net", "x.example.net", "NET", "example.com", "a.example.com", "b.a.example.com", "org", "notexample.com", "", "example.net:80", "."]
    paths = ["", "/", "/en", "/en/", "/en/5", "/de/1", "/d", "/fr/x/y", "/EN/", "//en/"]
    made = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?a=/b", "#x://y/z")] + [None, "", "example.net/en/", "a://b://net/", "x\n://net/\n/"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(made)], "page_id int, url string, rule string")
    found = urls.judge_urls(table, RULES).collect()
    assert len(found) == len(made)
    for r in found:
        rest = (made[r.page_id] or "").partition("://")[2]
        host = lower(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [(h.count("."), len(p), v, f"{h}{s}{p}") for v, rule in RULES for h, s, p in [rule.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        want = max(fits)[2:] if fits else ("allow", None)
        assert (r.host, r.path, r.verdict, r.rule) == (host, path, *want), made[r.page_id]


def vectors(spark, n=400, length=16):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, length)).astype("float32")
    for i in range(0, n // 2, 2):
        x[i + 1] = x[i] * 2 + rng.normal(size=length) * 0.05 * (i % 9)
    x[60:90] = x[60] + rng.normal(size=(30, length)) * 0.08
    x[91:95] = x[90]
    rows = [(i, [float(v) for v in r], i % 3 if i < 50 else 1) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * length, [float("nan")] * length, [None] * length, [float("inf")] + [1.0] * (length - 1), [1.0] * 3, [2.0] * 3]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 20, rows[0][1], None), (n + 21, rows[0][1], None)]
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, copies string").repartition(5), rows


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_near_vectors(spark, block_rows):
    table, rows = vectors(spark)
    good = [(i, np.array(v, float), l) for i, v, l in rows if usable(v) and any(v) and l is not None]
    links = [(a, b) for a, x, l in good for b, y, m in good
             if a < b and l == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
    root = components([r[0] for r in rows], links)
    count = {i: sum(i in link for link in links) for i, *_ in rows}
    found = near_vectors.near_vectors(table, block_rows=block_rows).collect()
    assert len(links) > 100
    assert sorted(map(tuple, found)) == sorted((i, count[i], root[i], root[i] == i) for i, *_ in rows)


@pytest.mark.parametrize("block_rows, query_rows", [(4096, 2048), (50, 7)])
def test_top_products(spark, block_rows, query_rows):
    table, rows = vectors(spark)
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, _ in rows if usable(v)}
    want = []
    for q in whole:
        if q % 20 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = top_k.top_products(table, F.col("vec_id") % 20 == 0, block_rows=block_rows, query_rows=query_rows).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_top_products_round_no_vector_to_filter_it(spark):
    odd = [(None, [9.0, 9.0]), (3, None), (4, []), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [float("-inf"), 1.0])]
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 2.0]), (2, [0.5, 1.0]), *odd], "vec_id long, embedding array<float>")
    found = top_k.top_products(table, F.lit(True))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 32768), (1, 2, 2, 32768), (2, 1, 1, 32768)]
    filters = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x and "embedding" in x]
    assert filters and not any("transform(" in x for x in filters)


def test_few_exact_vectors_are_read():
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if self.ndim == 2 and isinstance(at, np.ndarray):
                read.append(len(at))
            return super().__getitem__(at)

    rng = np.random.default_rng(8)
    ids, vectors = rng.permutation(3000) // 2, np.floor(rng.normal(size=(3000, 64)) * 256).astype(int)
    queries = np.concatenate([vectors[:20], -vectors[20:39], np.zeros((1, 64), int)])
    # The last query scores 0 with every vector, and its ties go to the smallest ids.
    found = top_k.search_block(ids, vectors.view(Watched), ids[:40], queries, 5)
    best = lambda i, q: sorted((-int(s), int(v)) for s, v in zip(vectors @ q, ids) if v != i)[:5]
    assert found == [(i, v, -s) for i, q in zip(ids[:40].tolist(), queries) for s, v in best(i, q)]
    assert sum(read) < 3010 + 39 * 30


def test_toxicity_learns_words_of_toxic_texts():
    # Invented words stand for insults.
    bad = ["grubnak", "fozzle", "plimsk", "drontu"]
    make = lambda toxic, n: " ".join([*(prose(n).split()), *(RNG.sample(bad, 3) if toxic else [])])
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.train([make(t, 40) for t in labels], labels)

    held = [i % 2 == 0 for i in range(100)]
    scores = toxicity.score_texts(model, pd.Series([make(t, RNG.choice([5, 60, 3000])) for t in held] + [None, "", "  "]))
    assert ((scores[:100] >= 0.5) == held).mean() > 0.97
    assert (scores[100:] < 0.5).all()
    for texts, kinds in (([], []), (["a"], [True]), ([None, "b"], [False, False])):
        assert toxicity.score_texts(toxicity.train(texts, kinds), pd.Series(["grubnak", None])).tolist() == [0, 0]


def test_toxic_phrase_of_harmless_words():
    """Made-up texts: all hold both words, only toxic ones hold them side by side."""
    def make(toxic: bool) -> str:
        words = prose(40).split()
        apart = ["grass", *words[:20], "eater", *words[20:]]
        return " ".join([*words[:20], "grass", "eater", *words[20:]] if toxic else apart)

    labels = [i % 3 == 0 for i in range(300)]
    model = toxicity.train([make(t) for t in labels], labels)
    held = [i % 2 == 0 for i in range(60)]
    assert (toxicity.score_texts(model, pd.Series([make(t) for t in held])) >= 0.5).tolist() == held


def test_long_dictionaries_keep_every_word():
    """Made-up words: far more typical ones than one volume holds, each decisive."""
    bad = [f"zq{chr(97 + i % 26)}{chr(97 + i // 26)}xvk" for i in range(600)]
    labels = [i % 2 == 0 for i in range(1200)]
    texts = [" ".join([*prose(20).split(), *([bad[(i // 2 + k) % 600] for k in range(0, 600, 50)] if t else [])]) for i, t in enumerate(labels)]
    model = toxicity.train(texts, labels)
    assert len(model.toxic) > 1
    assert (toxicity.score_texts(model, pd.Series([" ".join([prose(20), *bad[k:k + 12]]) for k in range(0, 600, 12)])) >= 0.9).all()


def test_toxic_passage_in_a_long_text():

    # Invented words stand for insults; some ordinary texts quote one of them.
    bad = ["grubnak", "fozzle", "plimsk", "drontu"]
    letters = str.maketrans("0123456789", "abcdefghij")
    long = [f"own{k}".translate(letters) for k in range(20_000)]
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.train([" ".join([*RNG.sample(long[:3000], 40), *RNG.sample(bad, 4 if t else i % 48 == 1)]) for i, t in enumerate(labels)], labels)
    assert model.by_chance > 0
    texts = [" ".join(long)] + [" ".join([*long[:k], *bad, *long[k:]]) for k in (0, 499, 998, 10_000, 19_999, 20_000)]
    assert (toxicity.score_texts(model, pd.Series(texts)) >= 0.5).tolist() == [False] + [True] * 6


def test_license_phrases_and_notices(spark):
    texts = [None, "", "All Rights Reserved.", "all rights  - reserved; CC BY, cc-by", "Général public license", "GENERAL public\nlicense x general public license",
             prose(50) + " Licensed under the Apache License, Version 2.0. " + prose(5), "This work is licensed under the GNU General Public License, version 3.",
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "the apache version of a license 2 0", "rights reserved all", "cc", "by"]
    texts += [f"{prose(3)} {t}" for t in texts if t]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for label, p in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        r, at = found[i], [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None)), text
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [found[i].labels for i in (6, 7, 8, 9, 10, 11)] == ["apache-2.0", "gpl,gpl-3.0", "mit", "cc-by,cc-by-nc-4.0", "", ""]


def test_empty_tables(spark, empty, tmp_path):
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert jaccard.near_duplicates(empty).count() == 0
    assert lines.remove_shared_passages(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert pieces.piece_digests(empty, library_file("piece_bpe_32k.model")).count() == 0
    token_files.write_token_files(empty, library_file("word_bpe_49k.json"), f"{tmp_path}/none", end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
    assert near_vectors.near_vectors(no_vectors).count() == 0
    assert top_k.top_products(no_vectors, F.lit(True)).count() == 0
    assert licenses.find_licenses(empty).count() == 0
    assert urls.judge_urls(empty.select("doc_id", F.col("text").alias("url")), RULES).count() == 0
    model = toxicity.train_model(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(empty, model).count() == 0


def test_words_of_text_without_blanks():
    long = "漢字" * 200 + "終"
    parts = toxicity.words_of(long)
    assert {len(w) for w in parts[:-1]} == {toxicity.LONGEST}
    assert "".join(w[:toxicity.LONGEST // 2] for w in parts[:-1]) + parts[-1] == long


def test_common_shingles_do_not_pass_for_rare_ones(spark):
    """Equal counts in all buckets, as in a very large table, say nothing about a shingle."""
    rng = random.Random(5)
    # Invented words: 400 texts share phrases, but each has enough words of its own; the last two are near copies.
    phrases = [f"p{k} q{k} r{k}" for k in range(40)]
    texts = [" ".join(f"{rng.choice(phrases)} w{i}x{k}" for k in range(60)) for i in range(400)]
    texts.append(texts[-1] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    equal = spark.sparkContext.broadcast(np.zeros(1 << jaccard.BUCKET_BITS, np.int64))
    _, _, lists = jaccard.rare_shingles(docs, 3, 90, equal, 64)
    assert lists.where("length > 64").count() == 0 < lists.count()
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, words=3, percent=90).collect()}
    assert found == {i: min(i, 399) for i in range(401)}


def test_texts_with_other_numbers_are_no_copies():
    # Invented words stand for insults; all texts are alike but for their numbers.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(30)) + (" grubnak fozzle" if i % 5 == 0 else "") for i in range(200)]
    model = toxicity.train(texts, [i % 5 == 0 for i in range(200)])
    assert [s >= 0.5 for s in toxicity.score_texts(model, pd.Series(texts))] == [i % 5 == 0 for i in range(200)]


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    # Invented words stand for insults.
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(30)) + (" grubnak fozzle" if i % 5 == 0 else "") for i in range(200)]
    want = toxicity.train(texts, [i % 5 == 0 for i in range(200)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # No texts come to the driver.
    monkeypatch.setattr(type(docs), "toPandas", None)
    assert toxicity.train_model(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")) == want != toxicity.Model()
