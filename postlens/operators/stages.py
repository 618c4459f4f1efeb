"""Enrichment as persistable Spark ML stages.

Four ``Transformer`` stages (date parts, language, location, subject
sentiment) with column parameters.  Each saves and loads with the standard
ML persistence (``stage.save(path)`` / ``Stage.load(path)``); lookup tables
are parameters holding the paths of their Parquet tables, so a reloaded
stage reads the same inputs.  Each stage is a thin wrapper over the
DataFrame operators, so a pipeline of them is one lazy Catalyst plan.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import date_parts
from postlens.operators import geo, language, sentiment


class _Stage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def _read(self, param: Param, df: DataFrame) -> DataFrame:
        return df.sparkSession.read.parquet(self.getOrDefault(param))


class DateStage(_Stage):
    """Adds ``day`` (``outputCol``) and ``month`` (``monthCol``) from archive time text."""

    monthCol = Param(Params._dummy(), "monthCol", "month column name", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "date", outputCol: str = "day", monthCol: str = "month"):
        super().__init__()
        self._setDefault(inputCol="date", outputCol="day", monthCol="month")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        day, month = date_parts(F.col(self.getInputCol()))
        return df.withColumn(self.getOutputCol(), day).withColumn(self.getOrDefault(self.monthCol), month)


class LanguageStage(_Stage):
    """Adds the stop-word language of ``inputCol``."""

    stopWordsPath = Param(Params._dummy(), "stopWordsPath", "stop-word table", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "content", outputCol: str = "language", stopWordsPath: str = ""):
        super().__init__()
        self._setDefault(inputCol="content", outputCol="language", stopWordsPath="")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stop = self._read(self.stopWordsPath, df)
        return language.detect_language(df, self.getInputCol(), self.getOutputCol(), stop)


class LocationStage(_Stage):
    """Adds the resolved US state of ``inputCol``; drops unresolved rows by default."""

    statesPath = Param(Params._dummy(), "statesPath", "state gazetteer", typeConverter=TypeConverters.toString)
    citiesPath = Param(Params._dummy(), "citiesPath", "city gazetteer", typeConverter=TypeConverters.toString)
    drop_unresolved = Param(Params._dummy(), "drop_unresolved", "drop rows without a state",
                            typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol: str = "location", outputCol: str = "parsed_location", statesPath: str = "",
                 citiesPath: str = "", drop_unresolved: bool = True):
        super().__init__()
        self._setDefault(inputCol="location", outputCol="parsed_location", statesPath="", citiesPath="",
                         drop_unresolved=True)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return geo.resolve_location(df, self.getInputCol(), self.getOutputCol(), self._read(self.statesPath, df),
                                    self._read(self.citiesPath, df), self.getOrDefault(self.drop_unresolved))


class SentimentStage(_Stage):
    """Adds ``<subject><outputCol>`` scores from the parse edges of post ``inputCol``."""

    edgesPath = Param(Params._dummy(), "edgesPath", "dependency edges", typeConverter=TypeConverters.toString)
    lexiconPath = Param(Params._dummy(), "lexiconPath", "valence lexicon", typeConverter=TypeConverters.toString)
    subjects = Param(Params._dummy(), "subjects", "subjects to score", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol: str = "id", outputCol: str = "_sentiment", edgesPath: str = "",
                 lexiconPath: str = "", subjects: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="id", outputCol="_sentiment", edgesPath="", lexiconPath="", subjects=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        subjects = self.getOrDefault(self.subjects)
        out = sentiment.add_subject_sentiment(df, self.getInputCol(), self._read(self.edgesPath, df),
                                              self._read(self.lexiconPath, df), subjects)
        suffix = self.getOutputCol()
        for s in subjects:
            if sentiment.score_column(s) != s + suffix:
                out = out.withColumnRenamed(sentiment.score_column(s), s + suffix)
        return out
