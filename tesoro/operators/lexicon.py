"""Class lexicon and class scores, and integer label codes.

With ``tf(d, w)`` the count of token w in row d, the lexicon is
``n(c, w) = sum of tf(d, w) over rows of class c`` and the class score of a
row is ``score(d, c) = sum over w of tf(d, w) * n(c, w)``: integer, not
normalised, 0 when nothing matches.

Plan shape: tokens are first reduced to ``(key, token, tf)``; when the input
is already hash-partitioned by the key (as current orders are) that
aggregation needs no shuffle. The lexicon is a map-side-combined aggregate on
``(class, token)``, so frequent tokens never gather on one task. Scoring joins
frequent tokens where the rows are and shuffles the occurrences of rare ones
only (``token_sums``). The label set is bounded
(checked against ``max_labels``) and is the only thing read to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesoro.operators.dictionary import bounded_rows
from tesoro.session import run_dir

MAX_LABELS = 10_000
BROADCAST_CELLS = 2_000_000  # numbers in a table that is sent to every task, 16 MB


def term_counts(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """``(key, token, tf)``: occurrences of each token in each row."""
    return (df.select(key, F.explode(tokens).alias("token"))
            .groupBy(key, "token").agg(F.count(F.lit(1)).alias("tf")))


def class_lexicon(df: DataFrame, key: str, label: str, tokens: str) -> DataFrame:
    """``(label, token, n)`` over rows with a non-null label."""
    labelled = df.where(F.col(label).isNotNull())
    return (labelled.select(label, F.explode(tokens).alias("token"))
            .groupBy(label, "token").agg(F.count(F.lit(1)).alias("n")))


def label_values(df: DataFrame, label: str, max_labels: int = MAX_LABELS) -> list:
    """The distinct non-null labels, sorted; fails if there are more than ``max_labels``."""
    rows = bounded_rows(df.where(F.col(label).isNotNull()).select(label).distinct(), max_labels)
    if rows is None:
        raise ValueError(f"more than {max_labels} distinct values in {label}")
    return sorted(r[0] for r in rows)


def sparse_scores(counts: DataFrame, lexicon: DataFrame, key: str, label: str) -> DataFrame:
    """``(key, label, score)`` for pairs with at least one shared token."""
    return (counts.join(lexicon, "token")
            .groupBy(key, label).agg(F.sum(F.col("tf") * F.col("n")).cast("long").alias("score")))


def occurrences(df: DataFrame, keys: Sequence[str], tokens: str) -> DataFrame:
    """``(*keys, token, tf)``: a row with ``tf`` 1 per token of each row, and one with a null token for a row without any."""
    return df.select(*keys, F.explode_outer(tokens).alias("token"), F.lit(1).alias("tf"))


def rest_lexicons(df: DataFrame, label: str, tokens: str, fold: str, folds: list) -> DataFrame:
    """``(fold, label, token, n)``: for each fold the class lexicon of the rows outside it."""
    own = (df.where(F.col(label).isNotNull()).select(fold, label, F.explode(tokens).alias("token"))
           .groupBy(fold, label, "token").agg(F.count(F.lit(1)).alias("n")))
    others = F.filter(F.lit(folds), lambda f: f != F.col(fold))
    return own.select(F.explode(others).alias(fold), label, "token", "n").groupBy(fold, label, "token").agg(F.sum("n").alias("n"))


def token_table(lexicon: DataFrame, label: str, labels: list, by: Sequence[str] = (),
                value: Callable[[Column], Column] = lambda n: n) -> DataFrame:
    """The lexicon as one row per token (and ``by``): its total ``n``, and ``v0, v1, ...``, a value of its count for each of ``labels``.

    The table is written to the work folder, so that the rows it was counted over are read once.
    """
    cells = [value(F.sum(F.when(F.col(label) == F.lit(v), F.col("n")).otherwise(0))).alias(f"v{i}") for i, v in enumerate(labels)]
    path = run_dir(lexicon.sparkSession, "token-table")
    lexicon.groupBy(*by, "token").agg(F.sum("n").alias("n"), *cells).write.parquet(path)
    return lexicon.sparkSession.read.parquet(path)


def token_sums(counts: DataFrame, table: DataFrame, keys: Sequence[str], by: Sequence[str] = (), cells: int = BROADCAST_CELLS) -> DataFrame:
    """``(*keys, known, v0, v1, ...)``: for each row in ``counts`` how many of its tokens ``table`` has, and the sums of their values.

    The most frequent tokens are sent to every task, where the many pairs of a row and such a token are summed before
    anything is shuffled. If the table has more than ``cells`` values, its rarer tokens are joined by shuffling their occurrences alone.
    """
    on, values = [*by, "token"], [c for c in table.columns if c not in (*by, "token", "n")]
    most = max(1, cells // (len(values) + 1))
    size = table.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).first()
    if size["rows"] <= most:
        pairs = counts.join(F.broadcast(table), on, "left")
    else:
        # at most ``most`` tokens can each have this share of all occurrences
        frequent = F.col("n") * most >= F.lit(size["n"])
        common, rare = table.where(frequent), table.where(~frequent)
        others = counts.join(F.broadcast(common.select(*on)), on, "left_anti").join(rare, on)
        pairs = counts.join(F.broadcast(common), on, "left").unionByName(others)
    known = F.sum(F.when(F.col("n").isNotNull(), F.col("tf")).otherwise(0)).alias("known")
    return pairs.groupBy(*keys).agg(known, *[F.coalesce(F.sum(F.col("tf") * F.col(v)), F.lit(0)).alias(v) for v in values])


def wide_scores(counts: DataFrame, lexicon: DataFrame, key: str, label: str, labels: list) -> DataFrame:
    """``(key, score_0, score_1, ...)``: the score of each of ``labels`` in turn, for every row in ``counts``."""
    sums = token_sums(counts, token_table(lexicon, label, labels), [key])
    return sums.select(key, *[F.col(f"v{i}").cast("long").alias(f"score_{i}") for i in range(len(labels))])


def class_scores(rows: DataFrame, counts: DataFrame, lexicon: DataFrame, key: str, label: str,
                 labels: list) -> DataFrame:
    """Dense ``(key, label, score)``: every row of ``rows`` times every label, 0 filled."""
    return long_scores(rows.select(key).distinct().join(wide_scores(counts, lexicon, key, label, labels), key, "left"), key, label, labels)


def long_scores(wide: DataFrame, key: str, label: str, labels: list) -> DataFrame:
    """``(key, label, score)`` of rows with a column ``score_<i>`` per label, 0 filled."""
    cells = [F.struct(F.lit(v).alias(label), F.coalesce(F.col(f"score_{i}"), F.lit(0).cast("long")).alias("score"))
             for i, v in enumerate(labels)]
    none = F.array().cast(f"array<struct<`{label}`:string,score:bigint>>")
    return wide.select(key, F.explode(F.array(*cells) if cells else none).alias("c")).select(key, f"c.{label}", "c.score")


def encode_labels(df: DataFrame, key: str, label: str, target: str = "target") -> DataFrame:
    """Codes from 0 by first appearance: labels sorted by their smallest key.

    The ranking window runs over one row per label, a bounded set.
    """
    firsts = (df.where(F.col(label).isNotNull()).groupBy(label)
              .agg(F.min(key).alias(f"first_{key}"), F.count(F.lit(1)).alias("n_orders")))
    order = Window.orderBy(f"first_{key}", label)
    return firsts.select(label, (F.row_number().over(order) - 1).cast("int").alias(target),
                         f"first_{key}", "n_orders")


def attach_codes(df: DataFrame, codes: DataFrame, label: str, target: str = "target") -> DataFrame:
    """Add the integer code of each row's label (null for unknown labels).

    The code table has one row per label and is sent to every task: shuffled by label, the rows of a class would meet in one task.
    """
    return df.join(F.broadcast(codes.select(label, target)), label, "left")


def argmax_scores(scores: DataFrame, key: str, label: str, score: str = "score") -> DataFrame:
    """Per key, the label with the largest score, ties to the smallest label.

    A ``row_number() == 1`` filter per key, which Spark plans as a group limit
    that also runs before the shuffle (at most one row per key leaves a task)
    and stays in generated code.
    """
    best = Window.partitionBy(key).orderBy(F.col(score).desc_nulls_first(), F.col(label).asc_nulls_first())
    return (scores.select(key, label, score).withColumn("_r", F.row_number().over(best))
            .where(F.col("_r") == 1).drop("_r"))
