"""Holdout splits and stratified folds from a seeded hash of the key.

``h`` is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned
integer, so a split depends only on the key and the seed, never on
partitioning or row order.

Ranks by ``(h, key)`` (exact holdout, folds) are computed without a
window over a whole class: ``h`` is uniform, so its top bits form buckets;
per-bucket counts (a small table) give each bucket's offset, and rows are
ranked only within their bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int) -> Column:
    """``h``: the first 8 hex digits of md5 of ``"<seed>:<key>"`` as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucketed_rank(df: DataFrame, partition: Sequence[str], h: str, key: str, bits: int = 12,
                  out: str = "rank") -> DataFrame:
    """Add the 0-based rank of each row within ``partition`` ordered by ``(h, key)``.

    ``h`` must be a 32-bit unsigned hash. Rows are ranked within
    ``partition + bucket`` (bucket = top ``bits`` bits of h) and offset by the
    counts of earlier buckets, so no task holds a whole partition.
    """
    bucket = (F.col(h) / F.lit(2 ** (32 - bits))).cast("int")
    df = df.withColumn("_bucket", bucket)
    part = list(partition)
    counts = df.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*part, "_bucket").orderBy(h, key)
    ranked = df.join(offsets, [*part, "_bucket"]).withColumn(
        out, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
    return ranked.drop("_bucket", "_offset")


def holdout_split(df: DataFrame, key: str, seed: int = 12345, test_percent: int = 20,
                  exact: bool = False) -> DataFrame:
    """Add ``h`` and ``split`` ('train' or 'test').

    Default: test when ``h % 100 < test_percent``. ``exact``: the
    ``ceil(test_percent% of n)`` rows with smallest ``(h, key)`` are test.
    """
    df = df.withColumn("h", seeded_hash(key, seed))
    if not exact:
        return df.withColumn("split", F.when(F.col("h") % 100 < test_percent, "test").otherwise("train"))
    n = df.count()
    n_test = math.ceil(n * test_percent / 100)
    ranked = bucketed_rank(df, [], "h", key, out="_rank")
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, key: str, target: str, h: str, k: int = 5) -> DataFrame:
    """Add ``fold``: rows dealt in turn into ``k`` folds, class by class.

    ``fold = (rows in classes with a smaller target + rank in class) mod k``,
    ranked by ``(h, key)``; per-class fold sizes differ by at most one.
    """
    sizes = df.groupBy(target).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy(target).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_class_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    ranked = bucketed_rank(df, [target], h, key, out="_rank").join(F.broadcast(offsets), target)
    return ranked.withColumn("fold", ((F.col("_class_offset") + F.col("_rank")) % k).cast("int")).drop(
        "_rank", "_class_offset")
