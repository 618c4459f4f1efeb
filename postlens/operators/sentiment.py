"""Subject sentiment from dependency edges and a valence lexicon.

A post's sentiment towards a subject is scored from the governor words of
the ``nsubj`` edges whose dependent is the subject ("vantor is a *liar*"):
``v`` is the sum of the words' lexicon valences (unknown words add 0) and
the score is ``round(v / sqrt(v^2 + 15), 4)``, the normalisation of the
lexicon-and-rules method.  A subject without words scores 0.0, and those
zeros count in state averages.

Live posts have no parse, so their stand-in words come from the text: each
token equal to a subject takes the next token that is not a copula,
article, negator or intensifier.

The lexicon is a small fixed table, inlined after a size check as a hashed
``IN`` set guarding a literal map; edge tables are aggregated per post
before any join, so a post's scores travel as one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.lookup import BROADCAST_LIMIT, LookupTooLarge, beside_texts, bounded_rows, fits

SUBJECT_RELATION = "nsubj"
# Words skipped when looking for the word that follows a subject in plain text.
STANDIN_SKIP = ["is", "are", "was", "were", "a", "an", "the", "not", "very", "so"]
# Tokens of lower-cased live text: letters, digits, apostrophes and underscores.
STANDIN_TOKEN = r"[\p{L}\p{N}'_]+"
NORMALISATION_ALPHA = 15.0


def score_column(subject: str) -> str:
    """Name of a subject's score column."""
    return f"{subject}_sentiment"


def compound(v: Column) -> Column:
    """Normalised score in (-1, 1), rounded half away from zero to 4 places."""
    return F.round(v / F.sqrt(v * v + F.lit(NORMALISATION_ALPHA)), 4)


class Lexicon:
    """Word valences: a literal map if they are few, else a column that ``beside`` adds."""

    FOUND = "_valences"

    def __init__(self, lexicon: DataFrame):
        self.table = lexicon.select("word", F.col("valence").cast("double").alias("valence"))
        try:
            self.valences = {r["word"]: r["valence"] for r in bounded_rows(self.table)}
            pairs = [x for k, v in sorted(self.valences.items()) for x in (F.lit(k), F.lit(v))]
            self.map = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        except LookupTooLarge:
            self.valences = None

    def beside(self, df: DataFrame, text_col: str, tokens: Callable[[Column], Column]) -> DataFrame:
        """``df`` ready for lookups of a text's ``tokens``; drop the column ``FOUND`` afterwards."""
        return df if self.valences is not None else beside_texts(df, text_col, tokens, self.table, self.FOUND)

    def lookup(self, word: Column) -> Column:
        """Valence of a word, NULL when it is not in the lexicon.

        Membership is a hashed ``IN`` set; the map (scanned linearly by Spark)
        is only consulted for words that are in the lexicon.
        """
        if self.valences is None:
            return F.try_element_at(F.col(self.FOUND), word)
        if not self.valences:
            return F.lit(None).cast("double")
        return F.when(word.isin(list(self.valences)), F.try_element_at(self.map, word))

    def valence(self, word: Column) -> Column:
        """Valence of a word, 0.0 when it is not in the lexicon."""
        return F.coalesce(self.lookup(word), F.lit(0.0))

    def sum_valence(self, words: Column) -> Column:
        """Sum of the valences of an array of words."""
        return F.aggregate(words, F.lit(0.0), lambda acc, w: acc + self.valence(w))


def with_valence(df: DataFrame, word_col: str, lexicon: DataFrame, out_col: str = "valence") -> DataFrame:
    """Add each row's word valence: a literal map when small, else a join."""
    known = Lexicon(lexicon)
    if known.valences is not None:
        return df.withColumn(out_col, known.valence(F.col(word_col)))
    lex = known.table.toDF("_w", "_v")
    lex = F.broadcast(lex) if fits(lex, BROADCAST_LIMIT) else lex
    joined = df.join(lex, df[word_col] == lex["_w"], "left")
    return joined.withColumn(out_col, F.coalesce("_v", F.lit(0.0))).drop("_w", "_v")


def subject_edges(edges: DataFrame, subjects: list[str]) -> DataFrame:
    """The ``nsubj`` edges whose dependent is exactly one of the subjects."""
    return edges.where((F.col("relation") == SUBJECT_RELATION) & F.col("dependent").isin(subjects))


def subject_words(edges: DataFrame, subjects: list[str]) -> DataFrame:
    """``post_id, subject, words``: governors in edge order, repeats kept."""
    grouped = subject_edges(edges, subjects).groupBy("post_id", F.col("dependent").alias("subject")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "governor"))).alias("_edges")
    )
    return grouped.select("post_id", "subject", F.col("_edges.governor").alias("words"))


def subject_scores_sparse(edges: DataFrame, lexicon: DataFrame, subjects: list[str]) -> DataFrame:
    """``post_id, subject, score`` for the subjects each post has words for."""
    scored = with_valence(subject_edges(edges, subjects), "governor", lexicon)
    return scored.groupBy("post_id", F.col("dependent").alias("subject")).agg(
        compound(F.sum("valence")).alias("score")
    )


def subject_scores_wide(edges: DataFrame, lexicon: DataFrame, subjects: list[str]) -> DataFrame:
    """``post_id`` and one score column per subject, for posts with any subject edge.

    One partial aggregation per post; a subject without edges scores 0.0.
    """
    scored = with_valence(subject_edges(edges, subjects), "governor", lexicon)
    aggs = [
        compound(F.coalesce(F.sum(F.when(F.col("dependent") == s, F.col("valence"))), F.lit(0.0))).alias(score_column(s))
        for s in subjects
    ]
    return scored.groupBy("post_id").agg(*aggs)


def add_subject_sentiment(posts: DataFrame, id_col: str, edges: DataFrame, lexicon: DataFrame,
                          subjects: list[str]) -> DataFrame:
    """Add ``<subject>_sentiment`` columns to posts by their id; 0.0 without a parse."""
    scores = subject_scores_wide(edges, lexicon, subjects).withColumnRenamed("post_id", "_sid")
    joined = posts.join(scores, posts[id_col] == scores["_sid"], "left").drop("_sid")
    for s in subjects:
        joined = joined.withColumn(score_column(s), F.coalesce(F.col(score_column(s)), F.lit(0.0)))
    return joined


def standin_tokens(text: Column) -> Column:
    """Tokens of lower-cased live text for stand-in subject words."""
    return F.regexp_extract_all(F.lower(text), F.lit(STANDIN_TOKEN), 0)


def standin_words(toks: Column, subject: str) -> Column:
    """Words following each occurrence of ``subject`` in a token array.

    For each token equal to the subject, the next token that is not in
    ``STANDIN_SKIP``; an occurrence with no such token gives no word.
    """
    nxt = F.transform(
        toks,
        lambda t, i: F.when(
            t == F.lit(subject),
            F.get(F.filter(F.slice(toks, i + 2, F.size(toks) + 1), lambda u: ~u.isin(STANDIN_SKIP)), 0),
        ),
    )
    return F.filter(nxt, lambda w: w.isNotNull())


def add_text_subject_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame, subjects: list[str]) -> DataFrame:
    """Add ``<subject>_sentiment`` scored from stand-in words of plain text.

    The token array is its own projection, computed once per row for all
    subjects.
    """
    lex = Lexicon(lexicon)
    out = lex.beside(df, text_col, standin_tokens).withColumn("_standin_tokens", F.coalesce(standin_tokens(F.col(text_col)), F.array().cast("array<string>")))
    for s in subjects:
        v = lex.sum_valence(standin_words(F.col("_standin_tokens"), s))
        out = out.withColumn(score_column(s), compound(v))
    return out.drop("_standin_tokens", lex.FOUND)
