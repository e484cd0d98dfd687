"""How far the values of new groups of rows lie from those of a reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_drift(new: DataFrame, reference: DataFrame, group: str, feature: str = "feature", value: str = "value") -> DataFrame:
    """For each ``group`` and ``feature`` of ``new``: ``n_values``, the ``distance`` of the shares of values, and the share ``unseen``.

    ``distance`` is half the sum of absolute differences, 0 for equal shares and 1 for nothing in common; ``unseen`` is the share of
    values that the reference lacks. Null is a value. Without any reference value both are 1. Only values of the group are joined: the
    reference's others add what is left of its shares.
    """
    # null and text stay apart in one key that can be joined
    name = F.coalesce(F.concat(F.lit("="), F.col(value).cast("string")), F.lit("")).alias("name")
    known = reference.groupBy(F.col(feature).alias("feature"), name).agg(F.count("*").alias("n_known"))
    all_known = known.groupBy("feature").agg(F.sum("n_known").alias("all_known"))
    found = new.groupBy(group, F.col(feature).alias("feature"), name).agg(F.count("*").alias("n"))
    totals = found.groupBy(F.col(group).alias("_group"), F.col("feature").alias("_feature")).agg(F.sum("n").alias("n_values"))
    joined = found.join(known, ["feature", "name"], "left").join(all_known, "feature", "left").join(
        totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("feature") == F.col("_feature")))
    share, usual = F.col("n") / F.col("n_values"), F.coalesce(F.col("n_known") / F.col("all_known"), F.lit(0.0))
    return joined.groupBy(group, "feature").agg(
        F.first("n_values").alias("n_values"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.sum(F.abs(share - usual)) + 1 - F.sum(usual)) / 2)).alias("distance"),
        (F.sum(F.when(F.col("n_known").isNull(), F.col("n")).otherwise(0)) / F.first("n_values")).alias("unseen"))
