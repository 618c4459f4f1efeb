"""Encoding with a merge-type SentencePiece model through a table of prefixes.

In a merge-type vocabulary every prefix of a text has exactly one last token: the
one that ends there and is compatible with the last token of the prefix before
it.  Two tokens are compatible if merging their joined text gives them back.  An
automaton finds all pieces in one pass over the text; the table keeps each
prefix's last token, and the ids are read from its end backwards.

No piece has a blank after another character, so a text is cut before its blanks, and
in the same way between words and the punctuation that no piece joins to a letter.
Each part is encoded once per task as long as it is remembered.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import bound_batches
from postlens.llm.recent import Recent, held

BLANK = "▁"
LETTER = r"[^\W_]"


class PieceEncoder:
    """Ids of whole texts, equal to those of the sentencepiece library without begin and end ids."""

    def __init__(self, model: bytes, keep: int = 200_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        usable = [i for i in range(lib.get_piece_size())
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.piece = {i: lib.id_to_piece(i) for i in usable}
        self.id = {p: i for i, p in self.piece.items()}
        self.score = {p: lib.get_score(i) for p, i in self.id.items()}
        self.length = {i: len(p) for i, p in self.piece.items()}
        self.automaton = ahocorasick.Automaton()
        for i, p in self.piece.items():
            self.automaton.add_word(p, i)
        self.automaton.make_automaton()
        self.single = {p for p in self.id if len(p) == 1}
        if {c for p in self.id for c in p} - self.single:
            raise ValueError("the model has pieces with characters that aren't pieces")
        # Parts are independent only if no piece has a blank after another character.
        self.cut = not any(BLANK in p.lstrip(BLANK) for p in self.id)
        joined = {c for p in self.id for c in re.findall(f"(?<={LETTER}).", p, re.S)}
        apart = "".join(sorted(c for c in self.single - joined if c.isascii() and not c.isalnum()))
        word = f"{BLANK}*{LETTER}++(?=[{re.escape(apart)}])|" if apart else ""
        self.parts = re.compile(f"{word}{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.fits = Recent(keep)
        self.known = Recent(keep)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging of the best-scored neighbours."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def compatible(self, a: int, b: int) -> bool:
        """Whether token ``b`` can follow token ``a`` (-1: the start of the text)."""
        try:
            return self.fits[a << 32 | b]
        except KeyError:
            left = [self.piece[a]] if a >= 0 else []
            found = self.merge("".join(left) + self.piece[b]) == [*left, self.piece[b]]
            self.fits.add(a << 32 | b, found)
            return found

    def _ids(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        last, length, fits = [-1] * (len(text) + 1), self.length, self.fits
        for end, token in self.automaton.iter(text):
            if last[end + 1] < 0:
                start = end + 1 - length[token]
                before = last[start]
                if start and before < 0:
                    continue
                fit = fits.get(before << 32 | token)
                if self.compatible(before, token) if fit is None else fit:
                    last[end + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]

    def part(self, text: str) -> str:
        """Comma-joined ids of one part; characters outside the vocabulary become byte tokens."""
        ids: list[int] = []
        run = 0
        for k, c in enumerate(text):
            if c not in self.single:
                ids += self._ids(text[run:k])
                ids += [self.library.piece_to_id(f"<0x{b:02X}>") for b in c.encode()]
                run = k + 1
        return ",".join(map(str, ids + self._ids(text[run:])))

    def encode(self, text: str) -> str:
        """Comma-joined ids of a whole text; an empty text has none."""
        text, known, out = self.library.normalize(text), self.known, []
        for p in self.parts.findall(text) if self.cut else [text] if text else []:
            try:
                out.append(known[p])
            except KeyError:
                out.append(self.part(p))
                if len(p) <= 64:
                    known.add(p, out[-1])
        return ",".join(out)

    def decode(self, ids: str) -> str:
        return self.library.decode(np.fromstring(ids, np.int32, sep=",").tolist()) if ids else ""


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` (array<int>), the ids of each whole text; null texts count as empty.

    All other columns pass through; an existing column ``ids`` is replaced.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.pandas_udf("string")
    def encode(text: pd.Series) -> pd.Series:
        encoder = held(PieceEncoder, model.value)
        return pd.Series([encoder.encode(t or "") for t in text], dtype=object)

    joined = encode(F.col("text"))
    return docs.withColumn("ids", F.split(joined, ",")).withColumn(
        "ids", F.when(F.col("ids") == F.array(F.lit("")), F.array()).otherwise(F.col("ids")).cast("array<int>"))


def read_model(path: str) -> bytes:
    """A model file, read where the job starts; tasks get its content."""
    with open(path, "rb") as f:
        return f.read()


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encode each text, decode its ids, and hash both.

    Null texts count as empty: no ids, and an empty decoded text.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(text: pd.Series) -> pd.DataFrame:
        encoder = held(PieceEncoder, model.value)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        rows = []
        for t in text:
            ids = encoder.encode(t or "")
            rows.append((ids.count(",") + 1 if ids else 0, sha(ids), sha(encoder.decode(ids))))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest(F.col("text")).alias("d")).select("doc_id", "d.*")
