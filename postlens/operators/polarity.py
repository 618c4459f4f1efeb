"""Whole-text polarity with the lexicon-and-rules method of Hutto and Gilbert (2014).

Each lexicon word's valence is adjusted by the rules of the method, all as
per-row array expressions (no shuffle, no Python):

* an all-capitals word in mixed-case text gains 0.733 in magnitude;
* an intensifier or dampener up to three words before adds or removes
  0.293 in magnitude, damped by 1, 0.95 and 0.9 with distance;
* a negator up to three words before multiplies by -0.74;
* words before "but" weigh 0.5 and words after it 1.5;
* each "!" (at most four) adds 0.292 in magnitude to the sum, two or three "?"
  add 0.18 each, and more of them 0.96;
* a fixed phrase counts as one word with a valence of its own.

``compound = s / sqrt(s^2 + 15)`` rounded to four places.  ``pos``,
``neg`` and ``neu`` are shares of the total weight, where a scored word
weighs its absolute valence plus 1 and any other word weighs 1.  The
lexicon is an input table; the method's own lexicon is not included, so scores approximate, not equal, those of the published tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.sentiment import Lexicon

TOKEN = r"[\p{L}\p{N}_']+"
CAPS_INCREMENT = 0.733
BOOST = 0.293
BOOST_DAMPING = [1.0, 0.95, 0.9]
NEGATION_SCALAR = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION = 0.292
MAX_EXCLAMATIONS = 4
QUESTION, MAX_QUESTIONS, MANY_QUESTIONS = 0.18, 3, 0.96
# Words that strengthen the next sentiment word.
INTENSIFIERS = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply", "enormously", "entirely", "especially",
    "exceptionally", "extremely", "fully", "greatly", "highly", "hugely", "incredibly", "intensely", "majorly",
    "more", "most", "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "totally", "tremendously", "truly", "unbelievably", "unusually", "utterly", "very",
]
# Words that weaken the next sentiment word.
DAMPENERS = ["almost", "barely", "hardly", "kinda", "less", "little", "marginally", "occasionally",
             "partly", "scarcely", "slightly", "somewhat", "sorta"]
# Words that do so only before "of".
DAMPENERS_WITH_OF = ["kind", "sort"]
# Words that negate a sentiment word up to three words later.
NEGATORS = [
    "aint", "ain't", "aren't", "cannot", "can't", "couldn't", "didn't", "doesn't", "don't", "hadn't",
    "despite", "hasn't", "haven't", "isn't", "neither", "never", "no", "nobody", "none", "nope", "nor", "not",
    "nothing", "nowhere", "rarely", "seldom", "shouldn't", "wasn't", "weren't", "without", "won't", "wouldn't",
]
# Valences of phrases that mean something else than their words.
PHRASES = {"the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0, "kiss of death": -1.5, "to die for": 3.0,
           "cut the mustard": 2.0, "hand to mouth": -2.0}


def _phrase_blanks() -> str:
    """A pattern for the blanks inside the fixed phrases."""
    inner = [(" ".join(words[:k]), " ".join(words[k:])) for words in map(str.split, PHRASES) for k in range(1, len(words))]
    return "(?i) (?:" + "|".join(rf"(?<=\b{before} )(?={after}\b)" for before, after in inner) + ")"


PHRASE_BLANK = _phrase_blanks()

# Category codes of the rule words.
INTENSIFIER, DAMPENER, NEGATOR = 1, 2, 3


def _category(t: Column) -> Column:
    """Rule category code of a lower-case token (0 for none), from hashed sets."""
    return (F.when(t.isin(INTENSIFIERS), F.lit(INTENSIFIER)).when(t.isin(DAMPENERS), F.lit(DAMPENER))
            .when(t.isin(NEGATORS), F.lit(NEGATOR)).otherwise(F.lit(0)))


def add_polarity(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``neg, neu, pos, compound`` columns scored from ``text_col``.

    Per-token arrays (lower-cased tokens, valences, rule categories, capitals)
    are separate projections computed once per row; the rules then only index
    into them, which keeps the expression small and each lookup single.
    """
    lex = Lexicon(lexicon)
    text = F.col(text_col)

    def is_cap(t: Column) -> Column:
        return (t == F.upper(t)) & (t != F.lower(t))

    phrases = {k.replace(" ", "_"): v for k, v in PHRASES.items()}
    phrase_values = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])

    def tokens(t: Column) -> Column:
        return F.regexp_extract_all(F.regexp_replace(t, PHRASE_BLANK, "_"), F.lit(TOKEN), 0)

    def valence(t: Column) -> Column:
        return F.when(t.isin(list(phrases)), F.try_element_at(phrase_values, t)).otherwise(lex.lookup(t))

    def category(t: Column, i: Column) -> Column:
        of = (t == "of") & F.get("_low", i - 1).isin(DAMPENERS_WITH_OF)
        return F.when(of, F.lit(DAMPENER)).otherwise(_category(t))

    staged = (
        lex.beside(df, text_col, lambda t: F.transform(tokens(t), F.lower)).withColumn("_toks", tokens(text))
        .withColumn("_low", F.transform("_toks", lambda t: F.lower(t)))
        .withColumn("_caps", F.transform("_toks", is_cap))
        .withColumn("_val", F.transform("_low", valence))
        .withColumn("_cat", F.transform("_low", category))
        .withColumn("_mixed", F.exists("_caps", lambda c: c) & F.exists("_caps", lambda c: ~c))
        .withColumn("_but", F.array_position("_low", "but"))
    )
    cat, caps, mixed, but = F.col("_cat"), F.col("_caps"), F.col("_mixed"), F.col("_but")

    def adjusted(v: Column, i: Column) -> Column:
        sign = F.signum(v)
        out = v + F.when(mixed & F.get(caps, i), sign * CAPS_INCREMENT).otherwise(0.0)
        negated = F.lit(False)
        for dist, damp in enumerate(BOOST_DAMPING, start=1):
            prev = F.get(cat, i - dist)
            out = out + F.when(prev == INTENSIFIER, sign * BOOST * damp).when(
                prev == DAMPENER, -sign * BOOST * damp).otherwise(0.0)
            negated = negated | F.coalesce(prev == NEGATOR, F.lit(False))
        out = out * F.when(negated, NEGATION_SCALAR).otherwise(1.0)
        weight = F.when(but > 0, F.when(i + 1 < but, BUT_BEFORE).when(i + 1 > but, BUT_AFTER).otherwise(1.0))
        return F.when(v.isNotNull(), out * F.coalesce(weight, F.lit(1.0)))

    def total_of(fn) -> Column:
        return F.aggregate("_vals", F.lit(0.0), lambda acc, v: acc + fn(v))

    def times(mark: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))

    questions = F.when(times("?") > MAX_QUESTIONS, MANY_QUESTIONS).when(times("?") > 1, times("?") * QUESTION).otherwise(0.0)
    marks = F.least(F.lit(MAX_EXCLAMATIONS), times("!")) * EXCLAMATION + questions
    sums = (
        staged.withColumn("_vals", F.transform("_val", adjusted))
        .withColumn("_s0", total_of(lambda v: F.coalesce(v, F.lit(0.0))))
        .withColumn("_s", F.col("_s0") + F.signum("_s0") * marks)
        .withColumn("_pos", total_of(lambda v: F.when(v > 0, v + 1.0).otherwise(0.0)))
        .withColumn("_neg", total_of(lambda v: F.when(v < 0, -v + 1.0).otherwise(0.0)))
        .withColumn("_scored", F.size(F.filter("_vals", lambda v: v.isNotNull() & (v != 0))))
        .withColumn("_total", F.col("_pos") + F.col("_neg") + (F.size("_toks") - F.col("_scored")).cast("double"))
    )
    total = F.col("_total")

    def share(x: Column) -> Column:
        return F.when(total > 0, F.round(x / total, 3)).otherwise(0.0)

    neu = (F.size("_toks") - F.col("_scored")).cast("double")
    present = text.isNotNull()
    return sums.select(
        *df.columns,
        F.when(present, share(F.col("_neg"))).alias("neg"),
        F.when(present, F.when(total > 0, share(neu)).otherwise(1.0)).alias("neu"),
        F.when(present, share(F.col("_pos"))).alias("pos"),
        F.when(present, F.round(F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + 15.0), 4)).alias("compound"),
    )


def polarity_label(compound: Column) -> Column:
    """1 for a positive compound score, -1 for a negative one, 0 for exactly 0."""
    return F.signum(compound).cast("int")
