"""Evaluation jobs over stored model outputs (``model_scores``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.operators import metrics as M
from tesoro.session import run_dir, work_dir
from tesoro.sources.tables import read_table

GROUP = ["task", "model", "scenario", "split"]
MODEL = ["task", "model", "scenario"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_prediction(_scores(spark, data_dir))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of each stored probability vector, lowest position on ties."""
    df = _scores(spark, data_dir).where(F.col("proba").isNotNull())
    best = M.argmax_position(F.col("proba"))
    return df.select("score_id", best["pos"].cast("int").alias("pred"), best["v"].alias("max_p")).where(
        F.col("pred").isNotNull())


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model, scenario and split."""
    return M.accuracy(_predicted(spark, data_dir), GROUP)


def cohen_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's kappa per model, scenario and split."""
    return M.cohen_kappa(_predicted(spark, data_dir), GROUP)


def quadratic_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratically weighted kappa per model, scenario and split."""
    return M.quadratic_kappa(_predicted(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, zero cells included, per model, scenario and split."""
    return M.confusion_matrix(_predicted(spark, data_dir), GROUP)


def confusion_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row percentages over labels seen in the truth, test split, rounded half to even."""
    test = _predicted(spark, data_dir).where(F.col("split") == "test")
    cm = M.confusion_matrix(test, MODEL, labels_from="actual")
    total = F.sum("n").over(Window.partitionBy(*MODEL, "actual"))
    return cm.withColumn("percent", F.bround(F.try_divide(100.0 * F.col("n"), total), 1))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with summary rows, on the test split."""
    test = _predicted(spark, data_dir).where(F.col("split") == "test")
    return M.classification_report(test, MODEL)


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-or-rest accuracy of each class code per order model, test split."""
    test = _predicted(spark, data_dir).where((F.col("split") == "test") & (F.col("task") == "orders"))
    return M.class_or_rest_accuracy(test, ["model", "scenario"])


def _salary_test(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scores(spark, data_dir).where(
        (F.col("task") == "salary") & (F.col("split") == "test") & F.col("proba").isNotNull())
    return df.select("model", "scenario", F.try_element_at("proba", F.lit(2)).alias("score"),
                     (F.col("actual") == 1).alias("positive")).where(F.col("score").isNotNull())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the salary models on the test split."""
    return M.roc_points(_salary_test(spark, data_dir), ["model", "scenario"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each salary model (trapezoid rule)."""
    return M.roc_auc(_salary_test(spark, data_dir), ["model", "scenario"])


def multiclass_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC area per class of the order models, plus the pooled micro-average (class null)."""
    df = _scores(spark, data_dir).where(
        (F.col("task") == "orders") & (F.col("split") == "test") & F.col("proba").isNotNull())
    pairs = df.select("model", "scenario", "actual", F.posexplode("proba").alias("class_code", "score"))
    pairs = pairs.select("model", "scenario", F.col("class_code").cast("int"), "score",
                         (F.col("actual") == F.col("class_code")).alias("positive"))
    per_class = M.roc_auc(pairs, ["model", "scenario", "class_code"])
    pooled = M.roc_auc(pairs, ["model", "scenario"]).select(
        "model", "scenario", F.lit(None).cast("int").alias("class_code"), "auc")
    return per_class.unionByName(pooled)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean multiclass log loss of the stored probabilities per model, scenario and split."""
    return M.log_loss(_scores(spark, data_dir), GROUP)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy and test kappa of every stored model, ranked by test kappa."""
    df = _predicted(spark, data_dir)
    acc = M.accuracy(df.where(F.col("split").isin("train", "test")), GROUP)
    train = acc.where(F.col("split") == "train").select(*MODEL, F.col("accuracy").alias("train_accuracy"))
    test = acc.where(F.col("split") == "test").select(*MODEL, F.col("accuracy").alias("test_accuracy"))
    kappa = M.cohen_kappa(df.where(F.col("split") == "test"), MODEL).withColumnRenamed("kappa", "test_kappa")
    models = df.select(*MODEL).distinct()
    out = models.join(train, MODEL, "left").join(test, MODEL, "left").join(kappa, MODEL, "left")
    order = Window.orderBy(F.desc_nulls_last("test_kappa"), *MODEL)
    return out.select(F.row_number().over(order).cast("int").alias("rank"), *MODEL, "train_accuracy",
                      "test_accuracy", "test_kappa")


def study_report(df: DataFrame) -> DataFrame:
    """Test kappa, accuracy and row count per model and scenario of predicted rows."""
    test = df.where(F.col("split") == "test")
    acc = M.accuracy(test, MODEL).withColumnRenamed("n", "n_test")
    return acc.join(M.cohen_kappa(test, MODEL), MODEL).select(*MODEL, "n_test", "accuracy", "kappa")


def evaluate_study_report(spark: SparkSession, data_dir: str, metrics_table: str | None = None) -> DataFrame:
    """Per model and scenario: test kappa, accuracy and rows; appended with a run time to a metrics table."""
    report = study_report(_predicted(spark, data_dir))
    target = metrics_table or os.path.join(work_dir(spark), "tables", "study_metrics")
    report.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(target)
    return report


def trial_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write model outputs partitioned by task, model and scenario, plus an index of the partitions."""
    root = out_dir or run_dir(spark, "trial_predictions")
    table, index_path = os.path.join(root, "predictions"), os.path.join(root, "index")
    scores = _scores(spark, data_dir)
    scores.write.mode("errorifexists").partitionBy(*MODEL).parquet(table)
    # with the written schema, as folder names such as scenario=001 would be read as numbers
    stored = spark.read.schema(scores.schema).parquet(table)
    index = stored.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_id").alias("n_records"),
        F.bool_and(F.col("proba").isNotNull()).alias("has_proba"))
    index.write.mode("errorifexists").parquet(index_path)
    return spark.read.parquet(index_path).select(*GROUP, "n_rows", "n_records", "has_proba")


def auto_accept_cutoff(spark: SparkSession, data_dir: str, target: float = 0.95) -> DataFrame:
    """Per model, the confidence above which its class may stand without a clerk, and the share of test records that covers.

    The cutoff is the smallest confidence from which on at least ``target`` of the validation rows are right. Rows are
    first counted by confidence; stored probabilities have six decimals, which bounds the values a model can have.
    """
    best = M.argmax_position(F.col("proba"))
    rows = _scores(spark, data_dir).where(F.col("split").isin("valid", "test") & F.exists("proba", lambda p: p.isNotNull() & ~F.isnan(p)))
    rows = rows.select(*MODEL, "split", "actual", best.alias("b")).select(
        *MODEL, "split", F.col("b.v").alias("c"), F.coalesce(F.col("b.pos") == F.col("actual"), F.lit(False)).cast("bigint").alias("right"))
    counts = rows.groupBy(*MODEL, "split", "c").agg(F.count(F.lit(1)).alias("n"), F.sum("right").alias("n_right"))
    above = Window.partitionBy(*MODEL).orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("n_right").over(above) / F.sum("n").over(above)
    cutoffs = (counts.where(F.col("split") == "valid").withColumn("share", share).where(F.col("share") >= target)
               .groupBy(*MODEL).agg(F.min("c").alias("cutoff")))
    test = counts.where(F.col("split") == "test")
    cutoffs = cutoffs.select("cutoff", *[F.col(c).alias(f"_{c}") for c in MODEL])
    joined = test.join(cutoffs, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MODEL], "left")
    taken = F.coalesce(F.col("c") >= F.col("cutoff"), F.lit(False))
    out = joined.groupBy(*MODEL).agg(
        F.first("cutoff").alias("cutoff"), F.sum("n").alias("n_test"), F.sum(F.when(taken, F.col("n")).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(taken, F.col("n_right")).otherwise(0)).alias("_right"))
    return out.select(*MODEL, "cutoff", "n_test", "n_accepted", (F.col("n_accepted") / F.col("n_test")).alias("coverage"),
                      F.try_divide("_right", "n_accepted").alias("accepted_accuracy"))
