"""Profiling jobs: class balance, missing values, distinct counts, lengths and frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tesoro.functions import text as T
from tesoro.operators import cleaning
from tesoro.operators import stats as S
from tesoro.operators.splits import holdout_split, seeded_hash
from tesoro.plans.common import KEY, LABEL, TEXT, lemmas, orders, spanish_stopwords
from tesoro.sources.tables import read_table

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per class label (null its own row) and their share."""
    counts = orders(spark, data_dir, [LABEL]).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(LABEL, "n", (F.col("n") / total).alias("share"))


def _is_floating(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw order table (NaN counts as missing)."""
    raw = read_table(spark, data_dir, "payment_orders")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in raw.schema.fields:
        missing = F.col(f.name).isNull()
        if _is_floating(f.dataType):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f.name))
    one = raw.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_missing"))
                      for f in raw.schema.fields])
    return one.select(F.explode(pairs).alias("p"), F.col("_rows").alias("n_rows")).select(
        "p.column_name", "p.n_missing", "n_rows")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct non-null values per column and distinct whole rows of the raw order table.

    All columns are profiled in one scan: each row is unpivoted to
    ``(column, value as text)`` and deduplicated map-side before the shuffle.
    """
    raw = read_table(spark, data_dir, "payment_orders")
    n_rows = raw.count()
    n_distinct_rows = raw.distinct().count()

    def as_text(f):
        c = F.col(f.name)
        if _is_floating(f.dataType):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        elif f.dataType.typeName() == "timestamp":  # local text is the same for both passes of a repeated hour
            c = F.unix_micros(c)
        return c.cast("string")

    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("v")) for f in raw.schema.fields])
    pairs = raw.select(F.explode(cells).alias("c")).select("c.column_name", "c.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    names = spark.createDataFrame([(f.name,) for f in raw.schema.fields], "column_name string")
    return names.join(distinct, "column_name", "left").select(
        "column_name", F.lit(n_rows).alias("n_rows"),
        F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"),
        F.lit(n_distinct_rows).alias("n_distinct_rows"))


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders(spark, data_dir).select(
        T.char_count(TEXT).alias("chars"), T.word_count(TEXT).alias("words"))


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of character and word lengths.

    Quartiles use Spark's exact ``percentile``, whose buffer holds one entry
    per distinct length, a small set.
    """
    lengths = _lengths(spark, data_dir)
    parts = []
    for m in ("chars", "words"):
        q = F.percentile(m, [0.25, 0.5, 0.75])
        parts.append(lengths.agg(
            F.lit(m).alias("measure"), F.count(m).alias("count"), F.avg(m).alias("mean"),
            F.stddev_samp(m).alias("std"), F.min(m).cast("double").alias("min"),
            q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), F.max(m).cast("double").alias("max")))
    return parts[0].unionByName(parts[1])


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of description character lengths, empty bins included."""
    counts = S.value_counts(_lengths(spark, data_dir), F.col("chars")).cache()
    lo, hi = counts.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        lo = hi = 0
    return S.equal_width_histogram(counts, bins, float(lo), float(hi))


def length_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of description word counts (bandwidth s * n^(-1/5))."""
    counts = S.value_counts(_lengths(spark, data_dir), F.col("words")).cache()
    x, c = F.col("x"), F.col("cnt")
    agg = counts.agg(F.sum(c).alias("n"), F.sum(c * x).alias("sx"), F.sum(c * x * x).alias("sxx"),
                     F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = agg["n"] or 0
    empty = counts.sparkSession.createDataFrame([], "point int, x double, density double")
    if n < 2:
        return empty
    mean = agg["sx"] / n
    var = max((agg["sxx"] - n * mean * mean) / (n - 1), 0.0)
    s = var ** 0.5
    if s == 0:
        return empty
    h = s * n ** (-1 / 5)
    return S.gaussian_kde(counts, points, n, h, agg["lo"] - 3 * h, agg["hi"] + 3 * h)


def approx_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of character length per class (null class its own group)."""
    df = orders(spark, data_dir, [TEXT, LABEL]).select(LABEL, T.char_count(TEXT).alias("v"))
    probs = list(QUANTILE_PROBS)
    q = df.groupBy(LABEL).agg(F.percentile_approx("v", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.lit(probs).alias("p"), F.col("q").alias("value"))
    return q.select(LABEL, F.explode(pairs).alias("z")).select(
        LABEL, F.col("z.p").alias("p"), F.col("z.value").cast("long").alias("value"))


def _clean_tokens(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    df = cleaning.clean_text(df, KEY, TEXT, spanish_stopwords(spark, data_dir), lemmas(spark, data_dir), out="clean")
    return df.withColumn("tokens", T.words("clean"))


def token_frequencies(spark: SparkSession, data_dir: str, class_name: str = "sueldos") -> DataFrame:
    """Occurrences of each cleaned token over the current orders of one class."""
    df = orders(spark, data_dir, [TEXT, LABEL]).where(F.col(LABEL) == class_name)
    toks = _clean_tokens(spark, data_dir, df)
    return toks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def term_weights(spark: SparkSession, data_dir: str, top: int = 200) -> DataFrame:
    """The most frequent corpus words (less stop words) weighted relative to the top word."""
    stop = spanish_stopwords(spark, data_dir)
    df = orders(spark, data_dir).withColumn("tokens", T.runs(F.lower(T.empty_if_null(TEXT)), r"[\p{L}\p{N}]+"))
    df = stop.remove(df, "tokens", KEY)
    counts = df.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.desc("n"), "token").limit(top)
    order = Window.orderBy(F.desc("n"), "token")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "token", "n", (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def top_terms(spark: SparkSession, data_dir: str, per_class: int = 10, overall: int = 20) -> DataFrame:
    """Ten most frequent cleaned tokens per class, and twenty overall under class '*'."""
    toks = _clean_tokens(spark, data_dir, orders(spark, data_dir, [TEXT, LABEL]))
    counts = (toks.select(LABEL, F.explode("tokens").alias("token"))
              .groupBy(LABEL, "token").agg(F.count(F.lit(1)).alias("n")))
    by_class = Window.partitionBy(LABEL).orderBy(F.desc("n"), "token")
    per = (counts.where(F.col(LABEL).isNotNull()).withColumn("rank", F.row_number().over(by_class))
           .where(F.col("rank") <= per_class))
    total = counts.groupBy("token").agg(F.sum("n").alias("n"))
    top = total.orderBy(F.desc("n"), "token").limit(overall)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "token")))
    return per.select(LABEL, F.col("rank").cast("int"), "token", "n").unionByName(
        top.select(F.lit("*").alias(LABEL), F.col("rank").cast("int"), "token", "n"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """The ``n`` current orders with the smallest seeded hash (reproducible sample)."""
    df = orders(spark, data_dir, [TEXT, LABEL]).withColumn("h", seeded_hash(KEY, seed))
    return df.orderBy("h", KEY).limit(n).select(KEY, TEXT, LABEL, "h")


def split_class_counts(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Train and test sizes per class after the holdout split."""
    df = holdout_split(orders(spark, data_dir, [LABEL]), KEY, seed)
    return df.groupBy(LABEL, "split").agg(F.count(F.lit(1)).alias("n"))


def slice_rows(spark: SparkSession, data_dir: str, n: int = 10, i: int = 6311) -> DataFrame:
    """The first ``n``, the last ``n`` and the ``i``-th current order by order id, to look at raw descriptions.

    Each slice is a top-k pick, so no task sorts all orders.
    """
    cur = orders(spark, data_dir)
    total = cur.count()
    row = F.row_number().over(Window.orderBy(KEY))

    def part(name: str, rows: DataFrame, before: int) -> DataFrame:
        return rows.select(F.lit(name).alias("slice"), (row - 1 + before).cast("bigint").alias("position"), KEY, TEXT)

    first = part("first", cur.orderBy(KEY).limit(n), 0)
    last = part("last", cur.orderBy(F.desc(KEY)).limit(n), max(total - n, 0))
    return first.unionByName(last).unionByName(part("nth", cur.orderBy(KEY).offset(i).limit(1), i))
