"""Shared inputs of the order jobs: current orders, dictionaries and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators.dictionary import Lemmas, StopWords
from tesoro.sources.tables import current_orders, lemma_table, stopwords

KEY = "order_id"
TEXT = "descripcion"
LABEL = "class"


def orders(spark: SparkSession, data_dir: str, columns: Sequence[str] = (TEXT,)) -> DataFrame:
    """Current orders with the given columns."""
    return current_orders(spark, data_dir, list(columns))


def spanish_stopwords(spark: SparkSession, data_dir: str) -> StopWords:
    """The Spanish stop list, matched against lower-cased tokens."""
    return StopWords(stopwords(spark, data_dir, "es"))


def english_stopwords(spark: SparkSession, data_dir: str) -> StopWords:
    """The English stop list, matched against lower-cased tokens."""
    return StopWords(stopwords(spark, data_dir, "en"))


def lemmas(spark: SparkSession, data_dir: str) -> Lemmas:
    """The word-form to lemma dictionary."""
    return Lemmas(lemma_table(spark, data_dir))


def lexicon_tokens(df: DataFrame, stop: StopWords, text: str = TEXT, out: str = "tokens") -> DataFrame:
    """Lexicon tokens: ``[a-z0-9]`` runs of the lower-cased text less stop words."""
    df = df.withColumn(out, T.alnum_tokens(text))
    return stop.remove(df, out, KEY)
