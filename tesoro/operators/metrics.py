"""Classification metrics as grouped aggregates.

Every metric takes group columns (task, model, scenario, split, ...), so one
pass scores many models. Kappa, reports and class-or-rest accuracy are
computed from per-label marginals (rows, predictions and hits per label),
one map-side-combined aggregate whose size is groups x labels; no metric
collects rows or compares all pairs of rows.

ROC points need running sums over scores sorted in descending order. They
are computed per score bucket: bucket totals (a small table) give offsets,
and the running sum inside each bucket covers only its own distinct
scores, so no task holds a whole model's scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 1024


def argmax_position(arr: Column) -> Column:
    """0-based position of the largest element; NaN and null rank below every number, lowest position wins ties."""
    init = F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("double").alias("v"))

    def better(x, best):
        x_num = x.isNotNull() & ~F.isnan(x)
        best_num = best.isNotNull() & ~F.isnan(best)
        return x_num & (~best_num | (x > best))

    def step(acc, i):
        x = F.element_at(arr, i + 1).cast("double")
        take = (acc["pos"] < 0) | better(x, acc["v"])
        return F.when(take, F.struct(i.alias("pos"), x.alias("v"))).otherwise(acc)

    best = F.aggregate(F.sequence(F.lit(0), F.size(arr) - 1), init, step)
    return F.when(F.size(arr) > 0, best)


def with_prediction(df: DataFrame, predicted: str = "predicted", proba: str = "proba", out: str = "pred") -> DataFrame:
    """``pred``: the stored prediction, else the argmax of the probabilities; rows with neither dropped."""
    arg = argmax_position(F.col(proba))
    df = df.withColumn(out, F.coalesce(F.col(predicted), arg["pos"]))
    return df.where(F.col(out).isNotNull())


def marginals(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    """``(groups..., label, r, c, d)``: per label seen on either side, its actual count,
    predicted count and hits."""
    hit = (F.col(actual) == F.col(pred)).cast("long")
    two = F.array(
        F.struct(F.col(actual).alias("label"), F.lit(1).cast("long").alias("r"), F.lit(0).cast("long").alias("c"),
                 hit.alias("d")),
        F.struct(F.col(pred).alias("label"), F.lit(0).cast("long").alias("r"), F.lit(1).cast("long").alias("c"),
                 F.lit(0).cast("long").alias("d")),
    )
    exploded = df.select(*groups, F.explode(two).alias("m")).select(*groups, "m.label", "m.r", "m.c", "m.d")
    return exploded.groupBy(*groups, "label").agg(
        F.sum("r").alias("r"), F.sum("c").alias("c"), F.sum("d").alias("d"))


def accuracy(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    """``(groups..., n, accuracy)``."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(actual) == F.col(pred)).cast("double")).alias("accuracy"))


def cohen_kappa(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    """``(groups..., kappa)``: 1 - observed disagreement / expected disagreement; null when the latter is 0."""
    m = marginals(df, groups, actual, pred)
    s = m.groupBy(*groups).agg(F.sum("r").alias("n"), F.sum("d").alias("diag"),
                               F.sum(F.col("r").cast("double") * F.col("c")).alias("rc"))
    expected = (F.col("n").cast("double") * F.col("n") - F.col("rc")) / F.col("n")
    kappa = F.when(expected != 0, 1 - (F.col("n") - F.col("diag")) / expected)
    return s.select(*groups, kappa.cast("double").alias("kappa"))


def quadratic_kappa(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    """``(groups..., kappa)`` with weights (p(i) - p(j))^2, p the position among sorted labels of the group."""
    m = marginals(df, groups, actual, pred)
    pos = m.withColumn("p", (F.row_number().over(Window.partitionBy(*groups).orderBy("label")) - 1).cast("double"))
    expected_parts = pos.groupBy(*groups).agg(
        F.sum("r").alias("n"),
        F.sum(F.col("r") * F.col("p") * F.col("p")).alias("rpp"),
        F.sum(F.col("c") * F.col("p") * F.col("p")).alias("cpp"),
        F.sum(F.col("r") * F.col("p")).alias("rp"),
        F.sum(F.col("c") * F.col("p")).alias("cp"))
    cells = df.groupBy(*groups, F.col(actual).alias("a"), F.col(pred).alias("b")).agg(F.count(F.lit(1)).alias("o"))
    pa = pos.select(*groups, F.col("label").alias("a"), F.col("p").alias("pa"))
    pb = pos.select(*groups, F.col("label").alias("b"), F.col("p").alias("pb"))
    observed = (cells.join(pa, [*groups, "a"]).join(pb, [*groups, "b"])
                .groupBy(*groups).agg(F.sum(F.col("o") * F.pow(F.col("pa") - F.col("pb"), 2)).alias("wo")))
    expected = (F.col("rpp") + F.col("cpp") - 2 * F.col("rp") * F.col("cp") / F.col("n"))
    out = expected_parts.join(observed, list(groups))
    return out.select(*groups, F.when(expected != 0, 1 - F.col("wo") / expected).cast("double").alias("kappa"))


def confusion_matrix(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred",
                     labels_from: str = "both") -> DataFrame:
    """``(groups..., actual, predicted, n)`` over the group's labels, zero cells included.

    ``labels_from`` is ``both`` (labels seen in truth or prediction) or
    ``actual`` (labels seen in truth; rows predicting anything else are dropped).
    The grid is labels x labels within each group, a bounded set.
    """
    if labels_from == "actual":
        labels = df.select(*groups, F.col(actual).alias("label")).distinct()
        df = df.join(labels.withColumnRenamed("label", pred), [*groups, pred], "left_semi")
    else:
        labels = marginals(df, groups, actual, pred).select(*groups, "label")
    grid = (labels.withColumnRenamed("label", "actual")
            .join(labels.withColumnRenamed("label", "predicted"), list(groups)))
    counts = df.groupBy(*groups, F.col(actual).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    return grid.join(counts, [*groups, "actual", "predicted"], "left").select(
        *groups, "actual", "predicted", F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def classification_report(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    """Precision, recall, F1 and support per label, plus accuracy, macro and weighted rows."""
    m = marginals(df, groups, actual, pred)
    precision = F.when(F.col("c") > 0, F.col("d") / F.col("c")).otherwise(0.0)
    recall = F.when(F.col("r") > 0, F.col("d") / F.col("r")).otherwise(0.0)
    per = m.select(*groups, F.col("label").cast("string").alias("row_label"), precision.alias("precision"),
                   recall.alias("recall"), F.col("r").alias("support"), F.col("d"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1)
    tot = per.groupBy(*groups).agg(
        F.sum("support").alias("n"), F.sum("d").alias("hits"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.col("hits") / F.col("n")
    rows = [
        per.select(*groups, "row_label", "precision", "recall", "f1", "support"),
        tot.select(*groups, F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"),
                   acc.alias("f1"), F.col("n").alias("support")),
        tot.select(*groups, F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                   F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        tot.select(*groups, F.lit("weighted avg").alias("row_label"), (F.col("wp") / F.col("n")).alias("precision"),
                   (F.col("wr") / F.col("n")).alias("recall"), (F.col("wf") / F.col("n")).alias("f1"),
                   F.col("n").alias("support")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def class_or_rest_accuracy(df: DataFrame, groups: Sequence[str], actual: str = "actual", pred: str = "pred") -> DataFrame:
    """``(groups..., class_code, accuracy)``: share of rows where (actual = c) equals (prediction = c)."""
    m = marginals(df, groups, actual, pred)
    n = F.sum("r").over(Window.partitionBy(*groups))
    wrong = F.col("r") + F.col("c") - 2 * F.col("d")
    return m.select(*groups, F.col("label").alias("class_code"), (1 - wrong / n).cast("double").alias("accuracy"))


def log_loss(df: DataFrame, groups: Sequence[str], actual: str = "actual", proba: str = "proba",
             eps: float = 1e-15) -> DataFrame:
    """``(groups..., n, log_loss)``: mean of -ln(max(p[actual], eps)); p is 0 beyond the array."""
    p = F.coalesce(F.try_element_at(F.col(proba), F.col(actual) + 1), F.lit(0.0))
    loss = -F.log(F.greatest(p, F.lit(eps)))
    return df.where(F.col(proba).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def _score_levels(df: DataFrame, groups: Sequence[str], score: str, positive: str, buckets: int) -> DataFrame:
    """Per group and distinct score: positives, negatives and running totals at or above the score."""
    levels = df.groupBy(*groups, score).agg(
        F.sum(F.col(positive).cast("long")).alias("pos"), F.sum((~F.col(positive)).cast("long")).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    levels = levels.withColumn("_b", F.when(F.col(score).isNull(), F.lit(-1)).otherwise(bucket))
    totals = levels.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"),
                                                F.count(F.lit(1)).alias("_bl"))
    higher = Window.partitionBy(*groups).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_b", F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
                            F.coalesce(F.sum("_bl").over(higher), F.lit(0)).alias("_ol"))
    within = Window.partitionBy(*groups, "_b").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    rank = F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(F.desc(score)))
    out = levels.join(offsets, [*groups, "_b"]).select(
        *groups, score, "pos", "neg", "_b", (F.col("_ol") + rank).alias("level"),
        (F.col("_op") + F.sum("pos").over(within)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(within)).alias("cum_neg"))
    return out


def roc_points(df: DataFrame, groups: Sequence[str], score: str = "score", positive: str = "positive",
               buckets: int = ROC_BUCKETS) -> DataFrame:
    """``(groups..., point, threshold, fpr, tpr)``; point 0 is (0, 0). Groups lacking a class give no rows.

    Scores are expected in [0, 1] for bucketing; others fall into the end buckets, which stays exact.
    """
    lv = _score_levels(df, groups, score, positive, buckets)
    sizes = df.groupBy(*groups).agg(F.sum(F.col(positive).cast("long")).alias("P"),
                                    F.sum((~F.col(positive)).cast("long")).alias("N"))
    sizes = sizes.where((F.col("P") > 0) & (F.col("N") > 0))
    lv = lv.join(sizes, list(groups))
    pts = lv.select(*groups, F.col("level").alias("point"), F.col(score).alias("threshold"),
                    (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = sizes.select(*groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts.withColumn("point", F.col("point").cast("int"))).withColumn(
        "point", F.col("point").cast("int"))


def roc_auc(df: DataFrame, groups: Sequence[str], score: str = "score", positive: str = "positive",
            buckets: int = ROC_BUCKETS) -> DataFrame:
    """``(groups..., auc)`` by the trapezoid rule over the ROC points.

    Each score level adds ``neg * (cum_pos_before + cum_pos_after) / 2`` to
    the area, so the sum needs no ordering beyond the running totals.
    """
    lv = _score_levels(df, groups, score, positive, buckets)
    part = lv.groupBy(*groups).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos"))).alias("_twice"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    part = part.where((F.col("P") > 0) & (F.col("N") > 0))
    return part.select(*groups, (F.col("_twice") / (2.0 * F.col("P") * F.col("N"))).alias("auc"))
