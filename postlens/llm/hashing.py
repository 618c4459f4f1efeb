"""Vectorised hashing of words, word shingles and lines for Arrow batches of texts.

The functions work on the UTF-8 bytes of many texts at once with numpy, so a
task hashes text at memory speed without a Python loop over words.  A word's
hash is a polynomial over its bytes (differences of running sums give every
word's value in one pass) followed by a mixing step.  All classes of bytes are
ASCII rules: bytes of non-ASCII characters always belong to the word.

Texts are handled in slices of about ``SLICE_BYTES``, which bounds a task's
working memory; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACES = frozenset(b" \t\n\v\f\r")

_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; kept up to the slice size."""
    if len(_powers["up"]) >= n:
        return _powers["up"][:n], _powers["down"][:n]
    size = max(n, SLICE_BYTES + 1)
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    if size == SLICE_BYTES + 1:
        _powers["up"], _powers["down"] = out
    return out[0][:n], out[1][:n]


def byte_table(is_word) -> np.ndarray:
    """256 byte values: 0 for separators, equal values for A-Z and a-z."""
    table = np.zeros(256, np.uint64)
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        if is_word(low):
            table[b] = _BYTE_VALUES[low]
    return table


#: Words between ASCII white space, A-Z lower-cased.
SPACED = byte_table(lambda b: b not in SPACES)
#: The same words with A-Z kept apart from a-z.
EXACT = np.where(SPACED != 0, _BYTE_VALUES, np.uint64(0))
#: Words of letters and digits; non-ASCII characters count as letters.
ALNUM = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive slices; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all words of a slice in order.  ``cut`` marks bytes at which a word begins in any case."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = table[data] != 0
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    if cut is not None:
        edges = np.union1d(edges, np.flatnonzero(cut[1:]) + 1)
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = SPACED) -> np.ndarray:
    up, down = _power(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up, dtype=np.uint64, out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and each text's first word index (one extra at the end)."""
    start, end = spans(data, offsets, table)
    return span_hashes(data, start, end, table), np.searchsorted(start, offsets)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, dtype=np.uint64, out=sums[1:])
    return mix((sums[size:] - sums[:count]) * down[:count])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A shingle is ``size`` consecutive words; a text with fewer words has its
    whole word sequence as its one shingle, a text without words has none.
    """
    run = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for j in range(size):
        run += hashes[j:j + len(run)] * _STEPS[j]
    run = mix(run)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            s = np.sort(run[a:b - size + 1])
            keep = np.empty(len(s), bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            out.append(s[keep])
        elif b > a:
            short = (hashes[a:b] * _STEPS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def fingerprint(items: np.ndarray) -> int:
    """One signed 64-bit value for a sequence of hashes (order matters)."""
    if not len(items):
        return 0
    at = mix(np.arange(1, len(items) + 1, dtype=np.uint64))
    total = mix(items ^ at).sum(dtype=np.uint64) + np.uint64(len(items))
    return int(mix(np.array([total])).view(np.int64)[0])


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over the links (a[i], b[i])."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        open_ = root[a] != root[b]
        if not open_.any() and np.array_equal(root, root[root]):
            break
    return root
