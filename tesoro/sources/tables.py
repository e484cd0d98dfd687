"""Readers for the order tables and the resolution of order versions.

``payment_orders`` holds one row per exported version of an order. Most jobs
work on *current* orders: per ``order_id`` the version with the greatest
``exported_at``. Versions with equal ``order_id`` and ``exported_at`` are
identical, so picking by ``max_by`` is deterministic.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER_KEY = "order_id"
VERSION_TIME = "exported_at"
CODED_COLUMNS = ("tipo_comp", "tipo_reg", "clase_reg", "tipo_cta", "tipo_pres")
NUMERIC_CODES = ("n_cuenta", "n_entidad", "cod", "fte_fin")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def nan_to_null(c: Column) -> Column:
    """A floating column with NaN turned into NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def latest_versions(
    versions: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = ORDER_KEY,
    version_col: str = VERSION_TIME,
    with_counts: bool = False,
) -> DataFrame:
    """One row per ``key``: the version with the greatest ``version_col``.

    Only ``columns`` (all by default) are carried, so the scan reads just what
    the caller needs. The pick is a ``row_number() == 1`` filter over a window
    per key; Spark plans it as a group limit that also runs before the
    shuffle, so each task ships at most one version per order and a key with
    very many versions does not swamp its reducer. The sort-based plan stays
    in generated code, unlike a ``max_by`` over a struct of strings.
    ``with_counts`` adds ``n_versions`` (distinct version times, counted by two
    map-side combined aggregates) and ``is_amended`` (more than one version).
    """
    cols = [c for c in (columns or versions.columns) if c not in (key, version_col)]
    newest = Window.partitionBy(key).orderBy(F.col(version_col).desc_nulls_last())
    out = (versions.select(key, version_col, *cols)
           .withColumn("_r", F.row_number().over(newest))
           .where(F.col("_r") == 1).drop("_r"))
    if not with_counts:
        return out
    counts = (versions.select(key, version_col).where(F.col(version_col).isNotNull()).distinct()
              .groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_versions")))
    return (out.join(counts, key, "left")
            .withColumn("n_versions", F.coalesce("n_versions", F.lit(0)))
            .withColumn("is_amended", F.col("n_versions") > 1))


def current_orders(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Current payment orders read from ``data_dir``, restricted to ``columns``."""
    return latest_versions(read_table(spark, data_dir, "payment_orders"), columns)


def stopwords(spark: SparkSession, data_dir: str, lang: str = "es") -> DataFrame:
    """Stop words of one language as a one-column ``word`` table."""
    return read_table(spark, data_dir, "stopword_list").where(F.col("lang") == lang).select("word").distinct()


def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-form to lemma dictionary as ``(form, lemma)``."""
    return read_table(spark, data_dir, "lemma_forms").select("form", "lemma")
