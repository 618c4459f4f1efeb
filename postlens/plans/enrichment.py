"""Enrichment jobs: language, US state and subject sentiment, and state averages.

The flagship answers "what is the average sentiment towards each subject
among posts from each US state?".  Its plan:

1. read statuses (only ``id`` and ``user.location`` reach the scan);
2. resolve the location with inlined gazetteer maps (no shuffle) and drop
   unlocated posts before anything expensive;
3. pre-aggregate the dependency edges to one score row per post, then join
   to the located posts on ``id`` (the only large shuffle);
4. store the enriched posts in the shared job folder;
5. average per state: a partial aggregate per task, then a tiny shuffle of
   at most one row per state and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import date_parts
from postlens.operators import geo, language, sentiment, stages
from postlens.session import job_dir
from postlens.sources import archive
from postlens.sources.tables import one_per_id, read_table, store, store_intermediate, table_path

SUBJECTS = ["vantor", "pellam"]
LIVE_TOPIC = "pellam"
# States left out of the 50-state map and of the sorted chart.
NON_STATES = ["DC", "PR"]
CHART_EXCLUDED = "District of Columbia"


def _gazetteers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "us_states"), read_table(spark, tables_dir, "us_cities")


# --- location ---------------------------------------------------------------

def load_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.load_cities(read_table(spark, tables_dir, "us_cities"))


def profile_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL author locations of the archive."""
    raw = read_table(spark, tables_dir, "raw_posts")
    return raw.select(F.col("user.location").alias("location")).where(F.col("location").isNotNull()).distinct()


def match_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = read_table(spark, tables_dir, "us_states")
    return geo.match_state(profile_locations(spark, tables_dir), "location", states)


def match_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities = read_table(spark, tables_dir, "us_cities")
    return geo.match_cities(profile_locations(spark, tables_dir), "location", cities)


def resolve_location(spark: SparkSession, tables_dir: str, drop_unresolved: bool = False) -> DataFrame:
    states, cities = _gazetteers(spark, tables_dir)
    raw = read_table(spark, tables_dir, "raw_posts").select("id", F.col("user.location").alias("location"))
    return geo.resolve_location(raw, "location", "parsed_location", states, cities, drop_unresolved)


def filter_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_location(spark, tables_dir, drop_unresolved=True)


# --- sentiment --------------------------------------------------------------

def subject_words(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    return sentiment.subject_words(read_table(spark, tables_dir, "parse_edges"), subjects)


def subject_sentiment_sparse(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    edges = read_table(spark, tables_dir, "parse_edges")
    return sentiment.subject_scores_sparse(edges, read_table(spark, tables_dir, "lexicon"), subjects)


def subject_sentiment(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """One row per distinct post id with a score per subject."""
    ids = read_table(spark, tables_dir, "raw_posts").select("id").distinct()
    edges = read_table(spark, tables_dir, "parse_edges")
    return sentiment.add_subject_sentiment(ids, "id", edges, read_table(spark, tables_dir, "lexicon"), subjects)


# Decimal places kept in averages of 4-place scores: far below the scores'
# precision, and enough to make the result independent of summation order.
AVERAGE_DIGITS = 10


def state_averages(enriched: DataFrame, subjects: list[str] = SUBJECTS) -> DataFrame:
    """Mean of each subject score per resolved state.

    The mean is rounded to ``AVERAGE_DIGITS`` places so that it does not
    depend on the order in which tasks add up their partial sums.
    """
    cols = [sentiment.score_column(s) for s in subjects]
    return enriched.groupBy("parsed_location").agg(*[F.round(F.avg(c), AVERAGE_DIGITS).alias(c) for c in cols])


def located_sentiment(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """Every located archive row with its subject scores."""
    states, cities = _gazetteers(spark, tables_dir)
    raw = read_table(spark, tables_dir, "raw_posts").select("id", F.col("user.location").alias("location"))
    located = geo.resolve_location(raw, "location", "parsed_location", states, cities, drop_unresolved=True)
    edges = read_table(spark, tables_dir, "parse_edges")
    return sentiment.add_subject_sentiment(located, "id", edges, read_table(spark, tables_dir, "lexicon"), subjects)


def state_sentiment(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """Flagship: average subject sentiment per US state, from stored enriched posts."""
    enriched = store_intermediate(located_sentiment(spark, tables_dir, subjects), "located-sentiment")
    return state_averages(enriched, subjects)


def state_map_table(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """The 50 states with their codes and averages, joined by name (never by position)."""
    avgs = state_sentiment(spark, tables_dir, subjects)
    states = read_table(spark, tables_dir, "us_states").where(~F.col("abrev").isin(NON_STATES))
    cols = [sentiment.score_column(s) for s in subjects]
    joined = states.join(F.broadcast(avgs), states["name"] == avgs["parsed_location"], "left")
    return joined.select(F.col("abrev").alias("code"), "name", *cols)


def sorted_states(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """State averages without District of Columbia, numbered in name order.

    The input has at most one row per gazetteer state, so the global window
    sorts a bounded table.
    """
    avgs = state_sentiment(spark, tables_dir, subjects).where(F.col("parsed_location") != CHART_EXCLUDED)
    cols = [sentiment.score_column(s) for s in subjects]
    ordered = avgs.withColumn("ord", F.row_number().over(Window.orderBy("parsed_location")))
    return ordered.select("ord", "parsed_location", *cols)


# --- language and dates -----------------------------------------------------

def date_parts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_posts")
    day, month = date_parts(F.col("created_at"))
    return raw.select("id", "created_at", day.alias("day"), month.alias("month"))


def _texts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str, DataFrame]:
    """The arguments of a detector: post texts, their column and the stop lists."""
    return read_table(spark, tables_dir, "raw_posts").select("id", "full_text"), "full_text", read_table(spark, tables_dir, "stop_words")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, text, stop = _texts(spark, tables_dir)
    scores = language.score_list(posts, text, stop).select("id", "scores")
    return one_per_id(scores).select("id", F.inline("scores"))


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, text, stop = _texts(spark, tables_dir)
    return one_per_id(language.detect_language(posts, text, "language", stop).select("id", "language"))


def detect_language_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, text, stop = _texts(spark, tables_dir)
    return one_per_id(language.detect_language_wide(posts, text, "language", stop).select("id", "language"))


# --- archive enrichment -----------------------------------------------------

def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the status archive to six fields, store it, read it back."""
    raw = read_table(spark, tables_dir, "raw_posts")
    return archive.ingest_archive(raw, job_dir(spark, "archive"))


def refresh_archive(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Each archived status once, with its newest counts: the archive's rows are merged into a stored table in batches."""
    raw = read_table(spark, tables_dir, "raw_posts")
    table = job_dir(spark, "statuses")
    part = F.pmod(F.xxhash64("id", "retweet_count", "favorite_count"), F.lit(batches))
    for batch in range(batches):
        archive.merge_statuses(raw.where(part == batch), table)
    return archive.read_merged_statuses(spark, table).drop("id_range")


def enrich_posts(posts: DataFrame, stop_words: DataFrame, states: DataFrame, cities: DataFrame,
                 edges: DataFrame, lexicon: DataFrame, subjects: list[str] = SUBJECTS) -> DataFrame:
    """Date parts, language, state and subject sentiment; unlocated posts are dropped before their text is read."""
    day, month = date_parts(F.col("date"))
    dated = posts.withColumn("day", day).withColumn("month", month)
    located = geo.resolve_location(dated, "location", "parsed_location", states, cities, drop_unresolved=True)
    located = language.detect_language(located, "content", "language", stop_words).select(*dated.columns, "language", "parsed_location")
    return sentiment.add_subject_sentiment(located, "id", edges, lexicon, subjects)


def _enrich_archive_job(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> tuple[DataFrame, int]:
    """Enrich the ingested archive, overwrite the enriched table, count rows written.

    The count is observed during the write, so the table is computed once.
    """
    posts = archive_ingest(spark, tables_dir)
    states, cities = _gazetteers(spark, tables_dir)
    enriched = enrich_posts(posts, read_table(spark, tables_dir, "stop_words"), states, cities,
                            read_table(spark, tables_dir, "parse_edges"), read_table(spark, tables_dir, "lexicon"),
                            subjects)
    written = Observation("enriched")
    target = job_dir(spark, "enriched")
    enriched.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    rows = written.get["rows"]
    return spark.read.schema(enriched.schema).parquet(target), rows


def enrich_archive(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    return _enrich_archive_job(spark, tables_dir, subjects)[0]


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of enriched rows written, as reported by the write."""
    _, rows = _enrich_archive_job(spark, tables_dir)
    return spark.createDataFrame([(rows,)], "rows bigint")


# --- live documents ---------------------------------------------------------

def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "index_docs")
    return archive.decode_documents(docs).select(
        "topic", "username", "content", "location", "date", "corrupt_record", "indexed_at")


def real_content(decoded: DataFrame) -> DataFrame:
    """Live posts whose content is present and not the text 'null'."""
    return decoded.where(F.col("content").isNotNull() & (F.col("content") != "null"))


def filter_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return real_content(parse_documents(spark, tables_dir)).select("username", "content", "location", "date")


def enrich_live(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """Language, state and stand-in subject sentiment of decoded live posts."""
    docs = real_content(parse_documents(spark, tables_dir).where(F.col("corrupt_record").isNull()))
    states, cities = _gazetteers(spark, tables_dir)
    located = geo.resolve_location(docs, "location", "parsed_location", states, cities, drop_unresolved=True)
    located = language.detect_language(located, "content", "language", read_table(spark, tables_dir, "stop_words"))
    scored = sentiment.add_text_subject_sentiment(located, "content", read_table(spark, tables_dir, "lexicon"), subjects)
    return scored.select("topic", "username", "content", "location", "date", "language", "parsed_location",
                         *[sentiment.score_column(s) for s in subjects])


def combined_dataset(spark: SparkSession, tables_dir: str, topic: str = LIVE_TOPIC,
                     subjects: list[str] = SUBJECTS) -> DataFrame:
    """Archive and one live topic in the common shape, stored as one table."""
    cols = ["content", "parsed_location", *[sentiment.score_column(s) for s in subjects]]
    arch = enrich_archive(spark, tables_dir, subjects).select(F.lit("archive").alias("source"), *cols)
    live = enrich_live(spark, tables_dir, subjects).where(F.col("topic") == topic)
    both = arch.unionByName(live.select(F.lit("live").alias("source"), *cols))
    return store(both, job_dir(spark, "combined"))


def join_subject_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive vantor averages beside live pellam averages, full outer join by state."""
    left = state_sentiment(spark, tables_dir, ["vantor"])
    right = state_averages(enrich_live(spark, tables_dir), ["pellam"])
    return left.join(right, "parsed_location", "full")


# --- persisted stages -------------------------------------------------------

def enrichment_stages(spark: SparkSession, tables_dir: str, subjects: list[str] = SUBJECTS) -> DataFrame:
    """Save the four enrichment stages, load them back and apply them in order."""
    built = [
        stages.DateStage(inputCol="date", outputCol="day", monthCol="month"),
        stages.LanguageStage(inputCol="content", outputCol="language",
                             stopWordsPath=table_path(tables_dir, "stop_words")),
        stages.LocationStage(inputCol="location", outputCol="parsed_location",
                             statesPath=table_path(tables_dir, "us_states"),
                             citiesPath=table_path(tables_dir, "us_cities")),
        stages.SentimentStage(inputCol="id", outputCol="_sentiment", edgesPath=table_path(tables_dir, "parse_edges"),
                              lexiconPath=table_path(tables_dir, "lexicon"), subjects=subjects),
    ]
    root = job_dir(spark, "stages")
    loaded = []
    for i, stage in enumerate(built):
        path = f"{root}/{i}-{type(stage).__name__}"
        stage.save(path)
        loaded.append(type(stage).load(path))
    df = archive_ingest(spark, tables_dir)
    for stage in loaded:
        df = stage.transform(df)
    return df.select("id", "day", "month", "language", "parsed_location",
                     *[sentiment.score_column(s) for s in subjects])
