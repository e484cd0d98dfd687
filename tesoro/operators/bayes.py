"""Multinomial naive Bayes with add-one smoothing, in closed form over aggregates.

From training rows: ``N_c`` rows of class c, ``T_c`` tokens of c, ``n(c, w)``
counts and ``V`` distinct training tokens. For a row d and class c:

    log_joint = ln(N_c / N) - K_d ln(T_c + V) + sum over w of tf(d, w) ln(n(c, w) + 1)

where ``K_d`` counts d's tokens known in training; unknown tokens are ignored.
A token has one row with ``ln(n(c, w) + 1)`` for every class, so a row's sums
over all classes come from one join (``lexicon.token_sums``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesoro.operators import lexicon as L


@dataclass
class NaiveBayesFit:
    """One or more fits: a single one, or one for the rows outside each fold."""

    table: DataFrame        # (fold, token, n, v0, v1, ...): logarithms of the counts + 1
    labels: list
    folds: list             # what the column ``fold`` of rows to score may hold; [0] for a single fit
    fold: str | None
    priors: list[list]      # per label and fold; None where the fit has no row of the label
    lengths: list[list]


def fit(train: DataFrame, key: str, label: str, tokens: str, fold: str | None = None) -> NaiveBayesFit:
    """Fit on rows with ``label`` and array column ``tokens``.

    With ``fold``, a column of few whole numbers, there is one fit for each number, on the rows that have another.
    """
    by = F.col(fold) if fold else F.lit(0)
    classes = train.groupBy(by.cast("int").alias("_fold"), label).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.size(tokens)).cast("long").alias("n_tokens")).collect()
    labels, folds = sorted({r[label] for r in classes}), sorted({r["_fold"] for r in classes}) or [0]
    rows = train.withColumn("_fold", by.cast("int"))
    lexicon = L.rest_lexicons(rows, label, tokens, "_fold", folds) if fold else L.class_lexicon(rows, key, label, tokens).withColumn("_fold", F.lit(0))
    table = L.token_table(lexicon, label, labels, ["_fold"], lambda n: F.log(n + 1.0))
    n_vocab = {r["_fold"]: r["count"] for r in table.groupBy("_fold").count().collect()}
    priors, lengths = [], []
    for v in labels:
        priors.append([])
        lengths.append([])
        for f in folds:
            fitted = [r for r in classes if not fold or r["_fold"] != f]
            own = [r for r in fitted if r[label] == v]
            priors[-1].append(math.log(sum(r["n_rows"] for r in own) / sum(r["n_rows"] for r in fitted)) if own else None)
            lengths[-1].append(math.log(max(1, sum(r["n_tokens"] for r in own) + n_vocab.get(f, 0))))
    return NaiveBayesFit(table, labels, folds, fold, priors, lengths)


def log_joints(model: NaiveBayesFit, rows: DataFrame, keys: Sequence[str], tokens: str) -> DataFrame:
    """``(*keys, log_joints)`` of every row, an element per label of the model; null for a class without training rows.

    ``keys`` tell the rows apart. Rows are scored by the fit without their fold if the model has several.
    """
    by = F.col(model.fold) if model.fold else F.lit(0)
    counts = L.occurrences(rows.withColumn("_fold", by.cast("int")), [*keys, "_fold"], tokens)
    sums = L.token_sums(counts, model.table, [*keys, "_fold"], ["_fold"])
    at = F.array_position(F.lit(model.folds), F.col("_fold")).cast("int") - 1

    def of_fold(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast("array<double>"), at) if model.fold else F.lit(values[0]).cast("double")

    joints = [of_fold(p) - F.col("known") * of_fold(t) + F.col(f"v{i}") for i, (p, t) in enumerate(zip(model.priors, model.lengths))]
    return sums.select(*keys, F.array(*joints).cast("array<double>").alias("log_joints"))


def likeliest(model: NaiveBayesFit, joints: str = "log_joints") -> Column:
    """The label with the largest log joint, ties to the smallest label; null without any."""
    return F.get(F.lit(model.labels), F.array_position(joints, F.array_max(joints)).cast("int") - 1)


def log_joint(model: NaiveBayesFit, rows: DataFrame, key: str, label: str, tokens: str) -> DataFrame:
    """``(key, label, log_joint)`` for every row of ``rows`` and every training class."""
    return long_joints(model, log_joints(model, rows, [key], tokens), [key], label)


def long_joints(model: NaiveBayesFit, scored: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """``log_joints`` as one row per label."""
    each = F.explode(F.arrays_zip(F.lit(model.labels).alias(label), F.col("log_joints").alias("log_joint")))
    return scored.select(*keys, each.alias("_x")).select(*keys, f"_x.{label}", "_x.log_joint").where(F.col("log_joint").isNotNull())


def posteriors(scores: DataFrame, key: str, value: str = "log_joint") -> DataFrame:
    """Add ``posterior``: exp(log_joint) normalised over a row's classes (stable in the maximum)."""
    w = Window.partitionBy(key)
    shifted = F.exp(F.col(value) - F.max(value).over(w))
    return scores.withColumn("_e", shifted).withColumn("posterior", F.col("_e") / F.sum("_e").over(w)).drop("_e")
