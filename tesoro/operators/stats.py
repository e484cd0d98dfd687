"""Distribution statistics as distributed aggregates.

``exact_quantile`` finds an order statistic without gathering the column in
one task: each pass counts values per equal-width bucket of the current
range (one small aggregate), keeps the bucket holding the wanted rank, and
repeats until few enough values remain to sort. Value-count tables keep
histogram and kernel-density work proportional to the number of distinct
values, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SELECT_BUCKETS = 4096
SELECT_FINISH = 50_000


def exact_order_statistic(df: DataFrame, col: str, rank: int) -> float | None:
    """The value of 0-based ``rank`` among the non-null values of ``col``, ascending."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    lo, hi, n = bounds[0], bounds[1], bounds[2]
    if n == 0 or rank < 0 or rank >= n:
        return None
    current = values
    while True:
        if lo == hi:
            return float(lo)
        m = current.count()
        if m <= SELECT_FINISH:
            window = current.orderBy("v").select("v").limit(rank + 1).collect()
            return float(window[rank][0])
        width = (hi - lo) / SELECT_BUCKETS
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(SELECT_BUCKETS - 1)).cast("int")
        counts = sorted(current.groupBy(bucket.alias("b")).count().collect())
        seen = 0
        for b, c in counts:
            if seen + c > rank:
                break
            seen += c
        rank -= seen
        current = current.where(bucket == b)
        edges = current.agg(F.min("v"), F.max("v")).first()
        lo, hi = edges[0], edges[1]


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Quantile ``p`` with linear interpolation between order statistics at ``p * (n - 1)``."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = p * (n - 1)
    lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
    lo = exact_order_statistic(df, col, lo_rank)
    if hi_rank == lo_rank:
        return lo
    hi = exact_order_statistic(df, col, hi_rank)
    return lo + (hi - lo) * (pos - lo_rank)


def value_counts(df: DataFrame, value: Column, name: str = "x") -> DataFrame:
    """``(x, cnt)``: distinct values and their multiplicities (map-side combined)."""
    return df.select(value.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("cnt"))


def equal_width_histogram(counts: DataFrame, bins: int, lo: float, hi: float) -> DataFrame:
    """``(bin, lo, hi, n)`` over ``[lo, hi]`` split into ``bins`` equal widths; empty bins kept.

    ``counts`` holds ``(x, cnt)``. The maximum falls in the last bin; when
    ``lo == hi`` every value is in bin 0.
    """
    width = (hi - lo) / bins
    if width > 0:
        idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        idx = F.lit(0)
    filled = counts.groupBy(idx.alias("bin")).agg(F.sum("cnt").cast("long").alias("n"))
    grid = counts.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
    )
    return edges.join(filled, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def gaussian_kde(counts: DataFrame, points: int, n: int, bandwidth: float, lo: float, hi: float) -> DataFrame:
    """``(point, x, density)``: Gaussian kernel density of ``(x, cnt)`` on an even grid.

    Each distinct value contributes to every grid point through one generated
    array, so the work is (distinct values) x (points) regardless of row count.
    """
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    norm = 1.0 / (n * bandwidth * math.sqrt(2 * math.pi))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = F.transform(
        grid,
        lambda i: F.struct(
            i.alias("point"),
            (F.col("cnt") * F.exp(-0.5 * F.pow((F.lit(lo) + i * F.lit(step) - F.col("x")) / F.lit(bandwidth), 2)))
            .alias("w"),
        ),
    )
    exploded = counts.select(F.explode(contrib).alias("c")).select("c.point", "c.w")
    dens = exploded.groupBy("point").agg((F.sum("w") * F.lit(norm)).alias("density"))
    return dens.select("point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"), "density")
