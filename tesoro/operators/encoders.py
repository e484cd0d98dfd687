"""Feature encoders: column roles, dummies, fitted one-hot slots and imputers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegralType, NumericType,
                               StringType)

from tesoro.operators.dictionary import bounded_rows
from tesoro.operators.stats import exact_quantile

MAX_CATEGORIES = 10_000


def column_roles(df: DataFrame, label: str, text: str, key: str) -> list[tuple[str, str]]:
    """``(column, role)`` for each column: label, text, key, numeric, categorical or other."""
    out = []
    for f in df.schema.fields:
        if f.name == label:
            role = "label"
        elif f.name == text:
            role = "text"
        elif f.name == key:
            role = "key"
        elif isinstance(f.dataType, (NumericType, BooleanType)):
            role = "numeric"
        elif isinstance(f.dataType, StringType):
            role = "categorical"
        else:
            role = "other"
        out.append((f.name, role))
    return out


def select_features(df: DataFrame, deny: Sequence[str]) -> list[tuple[int, str, bool]]:
    """``(position, column, selected)``: integer, floating or boolean columns not denied."""
    denied = set(deny)
    return [(i, f.name, isinstance(f.dataType, (IntegralType, DoubleType, FloatType, BooleanType))
             and f.name not in denied) for i, f in enumerate(df.schema.fields)]


def categories(df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES) -> dict[str, list]:
    """Sorted distinct non-null values of each column, computed in one pass.

    The value sets are read to the driver, so each is checked against
    ``max_categories``.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    pairs = (df.select(F.explode(cells).alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull())
             .distinct())
    rows = bounded_rows(pairs, max_categories * max(len(columns), 1))
    if rows is None:
        raise ValueError("too many categories to encode")
    out: dict[str, list] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["v"])
    for c, vals in out.items():
        if len(vals) > max_categories:
            raise ValueError(f"{c} has more than {max_categories} categories")
        vals.sort()
    return out


def dummy_feature_name(column: str, value: str) -> str:
    return f"{column}_{value}"


def dummies_long(df: DataFrame, key: str, cats: dict[str, list]) -> DataFrame:
    """``(key, feature, value)``: one 0/1 row per order, column and category (no shuffle)."""
    cells = []
    for c, vals in cats.items():
        for v in vals:
            cells.append(F.struct(F.lit(dummy_feature_name(c, v)).alias("feature"),
                                  F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias("value")))
    if not cells:
        return df.select(key, F.lit(None).cast("string").alias("feature"), F.lit(0).alias("value")).limit(0)
    return df.select(key, F.explode(F.array(*cells)).alias("d")).select(key, "d.feature", "d.value")


def dummy_slots(cats: dict[str, list]) -> list[tuple[str, str, str]]:
    """``(column, value, name)`` of each indicator; ``name`` is ``<column>_<value>`` made safe for ML.

    Values that differ only in case or punctuation would share a name; the later ones get a number.
    """
    taken, slots = set(), []
    for c, vals in cats.items():
        for v in vals:
            base = name = safe_name(dummy_feature_name(c, v))
            number = 1
            while name.lower() in taken:
                number += 1
                name = f"{base}__{number}"
            taken.add(name.lower())
            slots.append((c, v, name))
    return slots


def dummy_columns(cats: dict[str, list]) -> list[Column]:
    """Wide 0/1 indicator columns, named as ``dummy_slots`` says."""
    return [F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias(name) for c, v, name in dummy_slots(cats)]


def safe_name(name: str) -> str:
    """A column name usable in ML vector attributes and SQL without quoting."""
    out = "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in name)
    return out


def one_hot_slots(train: DataFrame, apply_to: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, column_name, slot, n_slots)``: alphabetical slots fitted on ``train``.

    Slots are a small table (distinct training values per column); values
    unseen in training, and nulls, get a null slot.
    """
    def long(df):
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                          for c in columns])
        return df.select(key, F.explode(cells).alias("p")).select(key, "p.column_name", "p.v")

    seen = long(train).where(F.col("v").isNotNull()).select("column_name", "v").distinct()
    slots = seen.withColumn("slot", (F.row_number().over(Window.partitionBy("column_name").orderBy("v")) - 1)
                            .cast("int"))
    sizes = seen.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n_slots"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    sizes = names.join(sizes, "column_name", "left").select(
        "column_name", F.coalesce("n_slots", F.lit(0)).alias("n_slots"))
    rows = long(apply_to)
    return (rows.join(slots, ["column_name", "v"], "left").join(sizes, "column_name")
            .select(key, "column_name", "slot", "n_slots"))


def present(c: Column, floating: bool) -> Column:
    return c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()


def impute_numeric(df: DataFrame, columns: Sequence[str], strategy: str = "mean") -> DataFrame:
    """Fill missing (null or NaN) values with the column mean or exact median, as double."""
    if strategy not in ("mean", "median"):
        raise ValueError("strategy must be 'mean' or 'median'")
    clean = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                        for c in columns])
    if strategy == "mean":
        fills = clean.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    else:
        fills = {c: exact_quantile(clean, c, 0.5) for c in columns}
    out = df
    for c in columns:
        v = F.col(c).cast("double")
        v = F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
        fill = fills[c]
        out = out.withColumn(c, v if fill is None else F.coalesce(v, F.lit(float(fill))))
    return out


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the most frequent value (ties to the smallest value)."""
    out = df
    for c in columns:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        best = counts.agg(F.min_by(F.col(c), F.struct(-F.col("n"), F.col(c))).alias("m")).first()["m"]
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(best)) if best is not None else F.col(c))
    return out
