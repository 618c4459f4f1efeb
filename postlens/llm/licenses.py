"""Licence notices in documents, found by the rarest words of licence texts.

One pass counts in how many documents each word of the licence texts occurs.  The
words with the highest inverse document frequency of each text become its index
entries, with their positions.  A second pass looks these words up in every
document: entries that agree on where the licence text would begin are counted,
and where enough of them agree, the text's mandatory phrases must stand there
word by word.  Both passes read documents in place and shuffle no text.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import hashing
from postlens.llm.batches import bound_batches

#: Phrases that are labels by themselves.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Common notices: label, text, and the phrases without which the text isn't that notice.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", ["permission is hereby granted free of charge"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license", "version 2 0"]),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    ("cc-by-4.0", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ["redistribution and use in source and binary forms"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
]
#: Index entries per notice, and the share of their weight that must agree.
RAREST, AGREEING = 6, 0.6


def _hashes(phrase: str) -> np.ndarray:
    data = phrase.encode()
    return hashing.words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), hashing.ALNUM)[0]


def _slices(texts: pa.Array):
    for _, data, offsets in hashing.slices(texts):
        yield hashing.words(data, offsets, hashing.ALNUM)


def _known(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of vocabulary words, and their numbers in the sorted vocabulary."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    where = np.flatnonzero(vocabulary[at] == words)
    return where, at[where]


@dataclass(frozen=True)
class Entry:
    """A notice with its rarest words as (word, position, weight), and its mandatory phrases."""

    label: str
    length: int
    postings: list[tuple[int, int, float]]
    phrases: list[np.ndarray]


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each vocabulary word occurs, and the number of documents."""
    def count(batches):
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for words, first in _slices(batch.column(0)):
                where, word = _known(words, vocabulary)
                pair = np.unique((np.searchsorted(first, where, side="right") - 1) * len(vocabulary) + word)
                total[:-1] += np.bincount(pair % len(vocabulary), minlength=len(vocabulary))
            total[-1] += len(batch)
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(total)), "n": total})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[rows["word"]] = rows["n"]
    return total[:-1], int(total[-1])


def build_index(frequencies: np.ndarray, documents: int, vocabulary: np.ndarray, notices=NOTICES) -> list[Entry]:
    weight = np.log((documents + 1) / (frequencies + 0.5)) + 0.01
    index = []
    for label, text, phrases in notices:
        words = np.searchsorted(vocabulary, _hashes(text))
        chosen = sorted(set(words.tolist()), key=lambda w: (-weight[w], w))[:RAREST]
        postings = [(w, k, float(weight[w])) for k, w in enumerate(words.tolist()) if w in chosen]
        index.append(Entry(label, len(words), postings, [_hashes(p) for p in phrases]))
    return index


def _places(words: np.ndarray, first: np.ndarray, phrase: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the candidate positions where the phrase stands inside one text, and their texts."""
    text = np.searchsorted(first, candidates, side="right") - 1
    fits = candidates + len(phrase) <= first[text + 1]
    at, text = candidates[fits], text[fits]
    same = np.ones(len(at), bool)
    for k, word in enumerate(phrase):
        same &= words[at + k] == word
    return at[same], text[same]


def _scan(words: np.ndarray, first: np.ndarray, vocabulary: np.ndarray, index: list[Entry], phrases: dict[str, np.ndarray]) -> list[pa.Array]:
    """The result's columns after doc_id, with one row per text of a slice."""
    count = len(first) - 1
    where, word = _known(words, vocabulary)
    order = np.argsort(word, kind="stable")
    begin = np.searchsorted(word[order], np.arange(len(vocabulary) + 1))
    holding = lambda w: where[order[begin[w]:begin[w + 1]]]
    starting = lambda phrase: _places(words, first, phrase, holding(int(np.searchsorted(vocabulary, phrase[0]))))

    n_base, score = np.zeros(count, np.int64), np.zeros(count)
    low, high = np.full(count, np.iinfo(np.int64).max), np.full(count, -1)
    base, labels = defaultdict(set), defaultdict(set)
    for label, phrase in phrases.items():
        at, text = starting(phrase)
        np.add.at(n_base, text, 1)
        np.minimum.at(low, text, at - first[text])
        np.maximum.at(high, text, at - first[text])
        score[text] = 1.0
        for t in set(text.tolist()):
            base[t].add(label)
            labels[t].add(label)
    for entry in index:
        start = np.concatenate([holding(w) - k for w, k, _ in entry.postings])
        text = np.concatenate([np.searchsorted(first, holding(w), side="right") - 1 for w, _, _ in entry.postings])
        weight = np.concatenate([np.full(len(holding(w)), v) for w, _, v in entry.postings])
        if not len(start):
            continue
        # A notice may begin before its text does, so the text is part of the key.
        key, group = np.unique(np.stack([text, start]), axis=1, return_inverse=True)
        share = np.bincount(group.ravel(), weight) / sum(v for _, _, v in entry.postings)
        found = [starting(p) for p in entry.phrases]
        for t, s, agreeing in zip(*key.tolist(), share.tolist()):
            if agreeing < AGREEING:
                score[t] = max(score[t], agreeing / 2)
            elif all(((x == t) & (at >= s) & (at < s + entry.length)).any() for at, x in found):
                labels[t].add(entry.label)
                score[t] = max(score[t], min(1.0, agreeing))
    none = n_base == 0
    names = lambda found: pa.array([",".join(sorted(found[t])) if t in found else "" for t in range(count)], pa.string())
    return [pa.array(np.diff(first)), pa.array(n_base), pa.array(low, mask=none), pa.array(high, mask=none), names(base), names(labels), pa.array(score)]


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of each whole text.

    Words are runs of letters and digits, non-ASCII characters included, with A-Z
    lower-cased.  ``n_base`` counts the places of ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts, else
    null.  ``labels`` adds the notices found.  ``score`` is 1 for a phrase, the
    agreeing share of a notice's rare words, or half of a share too small for a
    label.  Null and empty texts have no words.  All rows pass, repeated ones too.
    """
    bound_batches(docs.sparkSession)
    phrases = {label: _hashes(p) for label, p in PHRASES.items()}
    vocabulary = np.unique(np.concatenate([*phrases.values(), *(_hashes(text) for _, text, _ in NOTICES)]))
    index = build_index(*document_frequencies(docs, vocabulary), vocabulary)
    columns = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]]) for c in columns.split(", ")])

    def scan(batches):
        for batch in batches:
            at = 0
            for words, first in _slices(batch.column(1)):
                found = _scan(words, first, vocabulary, index, phrases)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(first) - 1), *found], schema=schema)
                at += len(first) - 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, columns)
