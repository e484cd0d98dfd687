"""Streaming jobs over order exports: current orders, class totals and classification of pending orders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators import lexicon as L
from tesoro.plans.common import KEY, LABEL, TEXT, lexicon_tokens, orders, spanish_stopwords
from tesoro.plans.lexicon_jobs import classify_by_lexicon
from tesoro.session import run_dir
from tesoro.sources.commits import write_once
from tesoro.sources.tables import read_table
from tesoro.streaming.current_orders import resolve_current, run_current_orders, stream_paths


def _source(data_dir: str) -> str:
    """The order exports as a file-stream path; a one-name glob lets a single file be streamed too."""
    return os.path.join(data_dir, "payment_orders[.]parquet")


def _run(spark: SparkSession, data_dir: str, name: str, columns, enrich=None, root: str | None = None) -> str:
    root = root or run_dir(spark, name)
    changes, checkpoint = stream_paths(root)
    schema = read_table(spark, data_dir, "payment_orders").schema
    run_current_orders(spark, _source(data_dir), schema, changes, checkpoint, columns, enrich)
    return changes


def stream_current_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current orders (latest version, version count) maintained from the order exports as a stream."""
    changes = _run(spark, data_dir, "stream_current_orders", ["class", "monto"], root=root)
    return resolve_current(spark, changes).select(KEY, "exported_at", "class", "monto", "n_versions")


def stream_class_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders and amount per class and fiscal year over the streamed current orders (labelled only)."""
    changes = _run(spark, data_dir, "stream_class_totals", ["class", "ejercicio", "monto"], root=root)
    cur = resolve_current(spark, changes).where(F.col("class").isNotNull())
    return cur.groupBy("class", "ejercicio").agg(F.count(F.lit(1)).alias("n_orders"),
                                                 F.sum("monto").alias("total_monto"))


def stream_classify_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pending orders classified as their exports stream in, against a lexicon fixed before the stream."""
    stop = spanish_stopwords(spark, data_dir)
    labelled = lexicon_tokens(orders(spark, data_dir, [TEXT, LABEL]), stop)
    lex = L.class_lexicon(labelled, KEY, LABEL, "tokens")
    lex_root = root or run_dir(spark, "stream_classify_orders")
    # a restarted stream goes on with the lexicon it began with, unless that was never finished
    fixed = write_once(spark, os.path.join(lex_root, "lexicons"), "lexicon", lambda: lex)

    def enrich(batch: DataFrame) -> DataFrame:
        pending = lexicon_tokens(batch.where(F.col(LABEL).isNull()), stop)
        scored = classify_by_lexicon(pending, fixed)
        return batch.select(KEY, "exported_at", "n_versions", LABEL).join(scored, KEY, "left")

    changes = _run(spark, data_dir, "stream_classify_orders", [LABEL, TEXT], enrich, root=lex_root)
    cur = resolve_current(spark, changes)
    return cur.where(F.col(LABEL).isNull()).select(KEY, "predicted_class", "best_score")


__all__ = ["stream_current_orders", "stream_class_totals", "stream_classify_orders"]
