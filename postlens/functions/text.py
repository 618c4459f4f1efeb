"""Column expressions over post text: tokens, hashtags, mentions, clients.

All of these are native Spark expressions, so they run inside whole-stage
code generation (or as interpreted JVM lambdas for the array functions) and
never leave the JVM.  Java regular expressions are code-point aware, and
``\\p{L}``/``\\p{N}`` give Unicode letters and digits, which is what a
Unicode-aware ``\\w`` means for post text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, digits or underscore.
WORD = r"[\p{L}\p{N}_]+"
# A word, or a maximal run of other characters that are not white space, so
# punctuation splits words but is kept as its own token.
WORD_OR_PUNCT = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"
HASHTAG = r"#([\p{L}\p{N}_]+)"
# Everything that is not an ASCII letter, plus shortest tag spans.
NON_LETTERS = r"<.+?>|[^A-Za-z]"
ANCHOR = r"(?is)<a\b[^>]*>(.*?)</a>"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Words of a text in order, case kept; NULL text gives NULL."""
    return F.regexp_extract_all(_c(text), F.lit(WORD), 0)


def lower_word_tokens(text: Column | str) -> Column:
    """Lower-cased words of a text in order."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD), 0)


def language_tokens(text: Column | str) -> Column:
    """Distinct lower-cased tokens for stop-word scoring (punctuation splits words)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_OR_PUNCT), 0))


def hashtags(text: Column | str) -> Column:
    """Hashtags of a text in order, without '#', case and repeats kept."""
    return F.regexp_extract_all(_c(text), F.lit(HASHTAG), 1)


def letter_tokens(text: Column | str) -> Column:
    """Lower-cased runs of ASCII letters after blanking tag spans and non-letters."""
    blanked = F.regexp_replace(_c(text), NON_LETTERS, " ")
    return F.filter(F.split(F.lower(F.trim(blanked)), r"\s+"), lambda t: F.length(t) > 0)


def mention_flag(text: Column | str, subject: str) -> Column:
    """1 when the lower-cased text contains the subject anywhere, else -1."""
    return F.when(F.lower(_c(text)).contains(subject.lower()), F.lit(1)).otherwise(F.lit(-1))


def client_name(source: Column | str) -> Column:
    """Display text of the first HTML anchor in a client ``source`` field.

    Inner tags are removed and the five common entities decoded (``&amp;``
    last, so ``&amp;lt;`` stays ``&lt;``).  No anchor gives NULL.
    """
    src = _c(source)
    inner = F.regexp_extract(src, ANCHOR, 1)
    text = F.regexp_replace(inner, r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.when(src.rlike(ANCHOR), text)


def split_spaces(text: Column | str) -> Column:
    """Split on each single space, keeping empty pieces (like Python's ``split(' ')``)."""
    return F.split(_c(text), " ", -1)
