"""Toxicity of whole texts by compression distance to two dictionaries.

One zstandard dictionary is trained on what toxic texts say more often than
ordinary ones, one on the reverse: single words, and pairs of words that are harmless
alone.  Every word and pair of a text is a window, framed so that only whole words
match.  A window counts as toxic when the toxic dictionary shrinks it to within
``slack`` bytes of the least possible length and the ordinary dictionary doesn't.  The
evidence is the number of distinct toxic windows, less what so many words have by
chance.  A long text is also judged in overlapping stretches, so that its length
doesn't hide a toxic passage; the highest evidence is looked up in a table of
calibrated probabilities.  The slack and the table are fitted on halves of the training
texts that the dictionaries of the other half haven't seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import bound_batches
from postlens.llm.recent import Recent, held

#: Runs of letters; non-ASCII characters count as letters.
WORD = re.compile(r"[^\x00-\x60\x7b-\x7f]+")
#: The same with digits, which tell apart texts that are alike otherwise.
WORD_OR_NUMBER = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LONGEST = 64
#: Short windows match a short dictionary best, so a longer one is split into volumes.
VOLUME_CHARS = 3000
#: Least log-likelihood ratio statistic, and ratio of rates, of a word in a dictionary.
EVIDENCE, RATIO = 11.0, 5.0
#: The least statistic of a pair; there are so many that some look typical by chance.
PAIR_EVIDENCE = 20.0
TOP_COUNT = 8
#: Words in a stretch; each begins in the middle of the one before.
STRETCH = 200


@dataclass(frozen=True)
class Model:
    """All that scoring needs; a few kilobytes."""

    toxic: tuple[bytes, ...] = ()
    ordinary: tuple[bytes, ...] = ()
    slack: int = 0
    by_chance: float = 0.0
    table: tuple[float, ...] = (0.0,) * (TOP_COUNT + 1)


def words_of(text: str | None, word: re.Pattern = WORD) -> list[str]:
    """Lower-cased words; longer ones, as in text without blanks, are cut into overlapping parts of ``LONGEST`` characters."""
    words = word.findall(text.lower()) if text else []
    if text and len(text) > LONGEST and max(map(len, words), default=0) > LONGEST:
        half = LONGEST // 2
        words = [w[k:k + LONGEST] for w in words for k in range(0, max(len(w) - half, 1), half)]
    return words


def pairs_of(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def stretches(words: list[str] | np.ndarray) -> list:
    """The words of the whole text, followed by its stretches if it is longer than one."""
    starts = range(0, len(words) - STRETCH // 2, STRETCH // 2) if len(words) > STRETCH else ()
    return [words, *(words[k:k + STRETCH] for k in starts)]


def _window(word: str) -> bytes:
    """A framed word or pair in two-byte characters: even short words are then long enough to match."""
    return f"<<<{word}>>>".encode("utf-16-le", "surrogatepass")


def train_dictionary(names: list[str], here: np.ndarray, there: np.ndarray, n_here: int, n_there: int) -> tuple[bytes, ...]:
    """The windows most typical of ``n_here`` texts, in volumes with the strongest last (nearest, so cheapest).

    ``here`` and ``there`` count the texts of either kind that have each word or pair.
    A pair says nothing new if one of its words is typical alone.
    """
    typical = np.flatnonzero((here >= 3) & (here / n_here >= RATIO * (there + 0.5) / n_there))
    x, y = here[typical].astype(float), there[typical].astype(float)
    expected = (x + y) * n_here / (n_here + n_there)
    strength = 2 * (x * np.log(x / expected) + y * np.log(np.maximum(y, 1e-9) / (x + y - expected)))
    ranked = sorted((-s, names[w]) for s, w in zip(strength.tolist(), typical.tolist()))
    chosen = [name for s, name in ranked if -s >= (PAIR_EVIDENCE if " " in name else EVIDENCE)]
    alone = {name for name in chosen if " " not in name}
    volumes, length = [[]], 0
    for name in chosen:
        if name in alone or alone.isdisjoint(name.split()):
            if length > VOLUME_CHARS:
                volumes.append([])
                length = 0
            volumes[-1].append(name)
            length += len(name) + 6
    return tuple(b"".join(map(_window, reversed(names))) for names in volumes if names)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        13, source_size=64, dict_size=len(dictionary), write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


class Windows:
    """Excess length of words and pairs under the toxic dictionary; recent answers are remembered."""

    def __init__(self, toxic: tuple[bytes, ...], ordinary: tuple[bytes, ...], keep: int = 150_000):
        self.toxic, self.ordinary = [_compressor(v) for v in toxic], [_compressor(v) for v in ordinary or (b"",)]
        trained = [w.removeprefix("<<<") for v in toxic for w in v.decode("utf-16-le", "surrogatepass").split(">>>")[:-1]]
        self.least = min((self._length(self.toxic, _window(w)) for w in trained), default=None)
        pairs = [w.split() for w in trained if " " in w]
        self.first, self.second = {a for a, _ in pairs}, {b for _, b in pairs}
        self.known = Recent(keep)

    @staticmethod
    def _length(volumes: list[zstandard.ZstdCompressor], window: bytes) -> int:
        return min(len(v.compress(window)) for v in volumes)

    def excess(self, name: str) -> int:
        """Bytes above the least length; 9 for 9 or more, or if the ordinary dictionary does as well.

        A pair is compared only if trained ones begin and end with its words.
        """
        try:
            return self.known[name]
        except KeyError:
            found = 9
        first, _, second = name.partition(" ")
        if self.least is not None and (not second or (first in self.first and second in self.second)):
            window = _window(name)
            length = self._length(self.toxic, window)
            if length - self.least < 9 and self._length(self.ordinary, window) > length + 1:
                found = length - self.least
        self.known.add(name, found)
        return found

    def toxic_windows(self, words: list[str], slack: int) -> set[str]:
        """The toxic words and pairs of a text."""
        excess = self.excess
        found = {w for w in set(words) if excess(w) <= slack}
        if self.first:
            first, second = self.first, self.second
            pairs = {f"{a} {b}" for a, b in zip(words, words[1:]) if a in first and b in second}
            found |= {p for p in pairs if excess(p) <= slack}
        return found


def _dictionaries(names: list[str], words: list[np.ndarray], toxic: np.ndarray) -> tuple[tuple[bytes, ...], tuple[bytes, ...]]:
    """The toxic and the ordinary dictionary from texts given as numbers of their distinct words and pairs."""
    seen, n = [], []
    for kind in (~toxic, toxic):
        held = [words[i] for i in np.flatnonzero(kind)]
        seen.append(np.bincount(np.concatenate([np.zeros(0, np.int64), *held]), minlength=len(names)))
        n.append(max(1, len(held)))
    return train_dictionary(names, seen[1], seen[0], n[1], n[0]), train_dictionary(names, seen[0], seen[1], n[0], n[1])


def _evidence(count: np.ndarray, words: np.ndarray, by_chance: float) -> np.ndarray:
    return np.clip(np.floor(count - 3 * by_chance * words + 0.5), 0, TOP_COUNT).astype(int)


def _numbered(text: str, number: dict[str, int], word: re.Pattern = WORD) -> np.ndarray:
    """The words of a text as numbers; new words get the next ones."""
    return np.fromiter((number.setdefault(w, len(number)) for w in words_of(text, word)), np.int64)


def _one_of_each(texts: list[str]) -> np.ndarray:
    """Texts to learn from: of near copies, which share their smallest hash of five words, mostly one."""
    def smallest(words: np.ndarray) -> int:
        run = np.zeros(max(len(words) - 4, 1), np.uint64)
        for k in range(min(5, len(words))):
            run = run * np.uint64(1_000_003) + words[k:k + len(run)].astype(np.uint64)
        return pd.util.hash_array(run).min()

    number: dict[str, int] = {}
    return np.sort(np.unique(np.array([smallest(_numbered(t, number, WORD_OR_NUMBER)) for t in texts], np.uint64), return_index=True)[1])


def train(texts: list[str | None], toxic: list[bool]) -> Model:
    """Fit dictionaries and thresholds; without texts of both kinds every score is 0."""
    # Copies say nothing new, and would make their words look typical.
    first = pd.DataFrame({"text": [t or "" for t in texts], "toxic": toxic}).drop_duplicates("text").sort_values("text")
    first = first.iloc[_one_of_each(list(first["text"]))]
    toxic = first["toxic"].to_numpy(bool)
    if toxic.all() or not toxic.any():
        return Model()
    number: dict[str, int] = {}
    texts = [_numbered(text, number) for text in first["text"]]
    names, size = list(number), len(number)
    pairs = lambda words: np.unique(words[:-1] * size + words[1:])
    # Only pairs that several toxic texts share can get into the toxic dictionary.
    seen, times = np.unique(np.concatenate([pairs(words) for words, t in zip(texts, toxic) if t]), return_counts=True)
    shared = seen[times >= 3]
    names += [f"{names[p // size]} {names[p % size]}" for p in shared.tolist()]
    parts, part_of, length = [], [], []
    for i, words in enumerate(texts):
        for part in stretches(words):
            distinct, held = np.unique(part), pairs(part)
            at = np.searchsorted(shared, held)
            at = at[shared[np.minimum(at, len(shared) - 1)] == held] if len(shared) else at[:0]
            parts.append(np.concatenate([distinct, size + at]).astype(np.int32))
            part_of.append(i)
            length.append(len(distinct))
    part_of, length = np.array(part_of), np.array(length, float)
    whole = np.searchsorted(part_of, np.arange(len(toxic)))
    words = [parts[k] for k in whole]
    half = np.zeros(len(words), bool)
    for kind in (toxic, ~toxic):
        half[np.flatnonzero(kind)[::2]] = True
    counts = np.zeros((4, len(parts)))
    for learn in (half, ~half):
        windows = Windows(*_dictionaries(names, [w for w, h in zip(words, learn) if h], toxic[learn]), keep=1000)
        excess = np.array([windows.excess(w) for w in names])
        for k in np.flatnonzero(~learn[part_of]):
            counts[:, k] = [(excess[parts[k]] <= slack).sum() for slack in range(4)]
    best = None
    for slack, count in enumerate(counts):
        by_chance = float(np.minimum(count, TOP_COUNT)[whole][~toxic].sum() / max(1, length[whole][~toxic].sum()))
        evidence = np.maximum.reduceat(_evidence(count, length, by_chance), whole)
        hits = np.bincount(evidence[toxic], minlength=TOP_COUNT + 1)
        total = np.bincount(evidence, minlength=TOP_COUNT + 1)
        share = (hits + 0.5) / (total + 1)
        share[0] = hits[0] / max(1, total[0])
        table = np.maximum.accumulate(np.clip(share, 0.001, 0.999))
        loss = -np.log(np.where(toxic, table[evidence], 1 - table[evidence])).sum()
        if best is None or loss < best[0]:
            best = loss, slack, by_chance, tuple(table.tolist())
    return Model(*_dictionaries(names, words, toxic), *best[1:])


def score_texts(model: Model, texts: pd.Series) -> pd.Series:
    windows, out = held(Windows, model.toxic, model.ordinary), []
    for text in texts:
        words = words_of(text)
        toxic = windows.toxic_windows(words, model.slack)
        evidence = 0
        if toxic:
            parts = stretches(words)
            count = [len(toxic.intersection(p)) + len(toxic.intersection(pairs_of(p))) for p in parts]
            evidence = _evidence(np.array(count), np.array([len(set(p)) for p in parts]), model.by_chance).max()
        out.append(model.table[int(evidence)])
    return pd.Series(out, dtype="float64")


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """(text, toxic) of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    A document counts once, and not at all if its text is longer than ``max_chars``.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    short = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
    return (short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
            .select("text", F.col("toxic").cast("boolean").alias("toxic")))


def train_model(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_chars: int = 50_000) -> Model:
    """A model from labelled documents.  The bounds limit what the training reads into one process.

    The training runs in a task, so only the model comes to the driver.
    """
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        model = train(list(sample["text"]), list(sample["toxic"]))
        return pd.DataFrame({name: [list(value) if isinstance(value, tuple) else value] for name, value in vars(model).items()})

    fitted = labelled_sample(docs, labels, max_rows, max_chars).groupBy().applyInPandas(
        fit, "toxic array<binary>, ordinary array<binary>, slack int, by_chance double, table array<double>").first()
    if fitted is None:
        return Model()
    return Model(tuple(map(bytes, fitted["toxic"])), tuple(map(bytes, fitted["ordinary"])), fitted["slack"], fitted["by_chance"], tuple(fitted["table"]))


def with_toxicity(docs: DataFrame, model: Model, out: str = "score") -> DataFrame:
    """Add the score of each whole text (0 to 1, higher: more likely toxic).

    Null and empty texts score as texts without toxic windows.  All other
    columns pass through; an existing column named ``out`` is replaced.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return score_texts(model, text)

    return docs.withColumn(out, score(F.col("text")))
