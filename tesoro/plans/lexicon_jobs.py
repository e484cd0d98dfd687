"""Lexicon and class-score jobs over current orders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators import lexicon as L
from tesoro.plans.common import KEY, LABEL, TEXT, lemmas, lexicon_tokens, orders, spanish_stopwords
from tesoro.session import run_dir


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = spanish_stopwords(spark, data_dir)
    return lexicon_tokens(orders(spark, data_dir, [TEXT, LABEL]), stop)


def class_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lexicon token per class over labelled current orders."""
    return L.class_lexicon(_tokens(spark, data_dir), KEY, LABEL, "tokens")


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order times every class: the class-score of its tokens."""
    return L.long_scores(*_wide_scores(spark, data_dir))


def _wide_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, str, list]:
    """One row per current order with a score per class; the key, the label and its values."""
    toks = _tokens(spark, data_dir)
    lex = L.class_lexicon(toks, KEY, LABEL, "tokens")
    labels = L.label_values(toks, LABEL)
    return L.wide_scores(L.occurrences(toks, [KEY], "tokens"), lex, KEY, LABEL, labels), KEY, LABEL, labels


def classify_unlabelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each unlabelled current order by the lexicon of the labelled ones."""
    toks = _tokens(spark, data_dir)
    lex = L.class_lexicon(toks, KEY, LABEL, "tokens")
    pending = toks.where(F.col(LABEL).isNull())
    return classify_by_lexicon(pending, lex)


def classify_by_lexicon(pending: DataFrame, lex: DataFrame) -> DataFrame:
    """``(order_id, predicted_class, best_score)`` for rows of ``pending`` (with ``tokens``).

    The best class has the highest score, ties to the smallest name; rows with
    no known token get score 0 and no class.
    """
    counts = L.term_counts(pending, KEY, "tokens")
    sparse = L.sparse_scores(counts, lex, KEY, LABEL).where(F.col("score") > 0)
    best = L.argmax_scores(sparse, KEY, LABEL)
    return (pending.select(KEY).join(best, KEY, "left")
            .select(KEY, F.col(LABEL).alias("predicted_class"),
                    F.coalesce(F.col("score"), F.lit(0).cast("long")).alias("best_score")))


def export_lexicon(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lexicon as one ``class -> map(token -> n)`` record per labelled class.

    Written as JSON to ``out_dir`` (a new run folder by default), next to
    which a feature table would be written.
    """
    toks = _tokens(spark, data_dir)
    lex = L.class_lexicon(toks, KEY, LABEL, "tokens")
    nested = lexicon_as_maps(toks.select(LABEL), lex, LABEL)
    target = out_dir or os.path.join(run_dir(spark, "lexicon"), "lexicon.json")
    nested.write.mode("errorifexists").json(target)
    return spark.read.schema(nested.schema).json(target)


def lexicon_as_maps(labelled: DataFrame, lex: DataFrame, label: str) -> DataFrame:
    """One row per label of ``labelled``: its tokens as a map to counts (empty map if none).

    Per class the map holds that class's vocabulary, which the nested export
    format requires in one record.
    """
    classes = labelled.where(F.col(label).isNotNull()).select(label).distinct()
    maps = lex.groupBy(label).agg(F.map_from_entries(F.collect_list(F.struct("token", "n"))).alias("words"))
    empty = F.create_map().cast("map<string,bigint>")
    return classes.join(maps, label, "left").select(label, F.coalesce("words", empty).alias("words"))


def lemma_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class scores with a lexicon of lemmas of number-free text, scored on raw lower-case words."""
    stop = spanish_stopwords(spark, data_dir)
    lem = lemmas(spark, data_dir)
    df = orders(spark, data_dir, [TEXT, LABEL]).withColumn("fit", T.runs(TEXT, r"\p{L}+"))
    df = stop.remove(df, "fit", KEY)
    df = lem.apply(df, "fit", KEY, probe=F.upper)
    df = df.withColumn("fit", F.transform("fit", F.lower)).withColumn("score_tokens", T.tokenize(TEXT))
    lex = L.class_lexicon(df, KEY, LABEL, "fit")
    labels = L.label_values(df, LABEL)
    return L.long_scores(L.wide_scores(L.occurrences(df, [KEY], "score_tokens"), lex, KEY, LABEL, labels), KEY, LABEL, labels)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of class scores per class over all current orders (population deviation)."""
    wide, *names = _wide_scores(spark, data_dir)
    path = run_dir(spark, "standardize")
    wide.write.parquet(path)  # read for the means, then for the values
    return standardize_long(L.long_scores(spark.read.parquet(path), *names), "class", "score").select(KEY, "class", "z")


def standardize_long(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``z`` = (value - mean) / population deviation per group; 0 where the deviation is 0."""
    stats = df.groupBy(group).agg(F.avg(value).alias("_mu"), F.stddev_pop(value).alias("_sd"))
    z = F.when(F.col("_sd") > 0, (F.col(value) - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    return df.join(F.broadcast(stats), group).withColumn("z", z).drop("_mu", "_sd")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer class codes by first appearance in order-id order."""
    return L.encode_labels(orders(spark, data_dir, [LABEL]), KEY, LABEL)


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-of-K indicator array of each labelled order's class code."""
    df = orders(spark, data_dir, [LABEL])
    codes = L.encode_labels(df, KEY, LABEL)
    k = codes.count()
    coded = L.attach_codes(df.where(F.col(LABEL).isNotNull()), codes, LABEL)
    onehot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.when(i == F.col("target"), 1).otherwise(0))
    return coded.select(KEY, "target", onehot.alias("onehot"))
