"""Text jobs over current orders: each returns ``(order_id, text)`` or token columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators import cleaning
from tesoro.operators.dictionary import Lemmas
from tesoro.operators.stemmer import stem_table
from tesoro.plans.common import KEY, TEXT, english_stopwords, lemmas, orders, spanish_stopwords


def _project(spark: SparkSession, data_dir: str, expr) -> DataFrame:
    return orders(spark, data_dir).select(KEY, expr(F.col(TEXT)).alias("text"))


def blank_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters outside ASCII letters, digits and Spanish accented letters become spaces."""
    return _project(spark, data_dir, T.blank_symbols)


def delete_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters other than ASCII letters, digits and whitespace are deleted."""
    return _project(spark, data_dir, T.delete_symbols)


def blank_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII punctuation becomes spaces."""
    return _project(spark, data_dir, T.blank_punctuation)


def split_letters_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """A space at each ASCII letter/digit boundary."""
    return _project(spark, data_dir, T.split_letters_digits)


def squeeze_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace runs collapsed to one space, ends trimmed."""
    return _project(spark, data_dir, T.squeeze_spaces)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased non-whitespace tokens and their count."""
    df = orders(spark, data_dir).select(KEY, T.tokenize(TEXT).alias("tokens"))
    return df.select(KEY, "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose lower case is a Spanish stop word are dropped."""
    stop = spanish_stopwords(spark, data_dir)
    df = orders(spark, data_dir).select(KEY, T.words(TEXT).alias("w"))
    return stop.remove(df, "w", KEY).select(KEY, T.join_tokens(F.col("w")).alias("text"))


def filter_token_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only all-letter or all-digit tokens are kept."""
    return _project(spark, data_dir, lambda c: T.join_tokens(T.keep_token_kinds(T.words(c))))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens equal to a dictionary form are replaced by its lemma."""
    lem = lemmas(spark, data_dir)
    df = orders(spark, data_dir).select(KEY, T.words(TEXT).alias("w"))
    return lem.apply(df, "w", KEY).select(KEY, T.join_tokens(F.col("w")).alias("text"))


def min_token_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more word characters."""
    return _project(spark, data_dir, lambda c: T.join_tokens(T.min_token_length(c)))


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case alphanumeric keywords, clipped at blocked prefixes."""
    return _project(spark, data_dir, lambda c: T.join_tokens(T.extract_keywords(c)))


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with later repeats removed."""
    return _project(spark, data_dir, lambda c: T.join_tokens(F.array_distinct(T.extract_keywords(c))))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main cleaning recipe."""
    df = orders(spark, data_dir)
    out = cleaning.clean_text(df, KEY, TEXT, spanish_stopwords(spark, data_dir), lemmas(spark, data_dir))
    return out.select(KEY, "text")


def clean_text_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ASCII cleaning recipe."""
    df = orders(spark, data_dir)
    out = cleaning.clean_text_ascii(df, KEY, TEXT, spanish_stopwords(spark, data_dir), lemmas(spark, data_dir))
    return out.select(KEY, "text")


def clean_text_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword cleaning recipe."""
    df = orders(spark, data_dir)
    out = cleaning.clean_text_keywords(df, KEY, TEXT, spanish_stopwords(spark, data_dir), lemmas(spark, data_dir))
    return out.select(KEY, "text")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stems of every distinct lower-case ASCII-letter token, with counts."""
    df = orders(spark, data_dir).select(KEY, T.runs(F.lower(T.empty_if_null(TEXT)), "[a-z]+").alias("tokens"))
    return stem_table(df, "tokens")


def clean_text_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English-style recipe with Porter stems of the corpus's all-letter tokens."""
    df = orders(spark, data_dir)
    letters = F.filter(T.tokenize(T.blank_punctuation(T.empty_if_null(TEXT))), lambda t: t.rlike("^[a-z]+$"))
    vocab = df.select(KEY, letters.alias("tokens"))
    stems = Lemmas(stem_table(vocab, "tokens"), "form", "stem")
    out = cleaning.clean_text_stemmed(df, KEY, TEXT, english_stopwords(spark, data_dir), stems,
                                      lemmas(spark, data_dir))
    return out.select(KEY, "text")


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character and word counts of raw and cleaned descriptions."""
    df = orders(spark, data_dir)
    df = cleaning.clean_text(df, KEY, TEXT, spanish_stopwords(spark, data_dir), lemmas(spark, data_dir),
                             out="clean")
    return df.select(
        KEY,
        T.char_count(TEXT).alias("description_size"),
        T.word_count(TEXT).alias("description_words_count"),
        T.char_count("clean").alias("text_size"),
        T.word_count("clean").alias("text_words_count"),
    )
