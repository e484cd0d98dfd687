"""Order classifiers: feature preparation, model families, persistence and importance.

Every job splits current labelled orders by the seeded holdout (seed 12345),
fits everything data-dependent (codes aside) on training rows only, writes
the feature table once to the work folder (cutting lineage, so the many fits
that follow re-read Parquet rather than recompute the text pipeline), and
scores the held-out orders.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators import lexicon as L
from tesoro.operators import metrics as M
from tesoro.operators.boosting import BoostedClasses, fit_boosted_classes
from tesoro.operators.features import OrderFeatures, OrderFeaturesModel
from tesoro.operators.linear import fit_linear_classes
from tesoro.operators.models import OneVsRest, argmax, load_json, save_json
from tesoro.operators.splits import holdout_split, stratified_folds
from tesoro.operators.vectorize import TfidfFeatures, word_terms
from tesoro.plans.common import KEY, LABEL, TEXT, lemmas, orders, spanish_stopwords
from tesoro.session import run_dir, work_dir
from tesoro.sources.tables import CODED_COLUMNS, NUMERIC_CODES

SEED = 12345


@dataclass
class OrderDesign:
    """A fitted feature model and the materialised feature table (with ``split``)."""

    spec: OrderFeatures
    model: OrderFeaturesModel
    table: DataFrame
    root: str

    @property
    def labels(self) -> list:
        return self.model.labels

    def split(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def order_spec(spark: SparkSession, data_dir: str) -> OrderFeatures:
    return OrderFeatures(KEY, TEXT, LABEL, CODED_COLUMNS, NUMERIC_CODES, spanish_stopwords(spark, data_dir),
                         lemmas(spark, data_dir))


def stored_orders(spark: SparkSession, data_dir: str, root: str, spec: OrderFeatures, seed: int = SEED,
                  labelled_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Current orders with ``split``, ``h`` and lexicon ``tokens``, written once for all fits; and the label codes."""
    df = orders(spark, data_dir, [TEXT, LABEL, *CODED_COLUMNS, *NUMERIC_CODES])
    rows = df.where(F.col(LABEL).isNotNull()) if labelled_only else df
    rows = materialize(spec.tokens(holdout_split(rows, KEY, seed)), os.path.join(root, "orders"))
    return rows, L.encode_labels(rows, KEY, LABEL)


def fit_design(spec: OrderFeatures, rows: DataFrame, codes: DataFrame, fit_on: Column, root: str,
               keep: Sequence[str] = ("split", "h")) -> OrderDesign:
    """Fit the feature model on the labelled rows where ``fit_on`` holds; write the feature table of all ``rows`` under ``root``."""
    model = spec.fit(rows.where(fit_on & F.col(LABEL).isNotNull()), codes)
    model.lexicon = materialize(model.lexicon, os.path.join(root, "lexicon"))
    return OrderDesign(spec, model, materialize(model.transform(rows, keep=keep), os.path.join(root, "features")), root)


def order_design(spark: SparkSession, data_dir: str, name: str, seed: int = SEED,
                 labelled_only: bool = True) -> OrderDesign:
    """Split current orders, fit the feature model on training rows and write the feature table."""
    root, spec = run_dir(spark, name), order_spec(spark, data_dir)
    rows, codes = stored_orders(spark, data_dir, root, spec, seed, labelled_only)
    return fit_design(spec, rows, codes, F.col("split") == "train", root)


def fold_designs(spark: SparkSession, data_dir: str, name: str, k: int, seed: int = SEED) -> list[OrderDesign]:
    """For each of ``k`` class-stratified folds of the training orders, features fitted without that fold.

    A lexicon that had seen a held-out order's label would give the label away in its class scores.
    """
    root, spec = run_dir(spark, name), order_spec(spark, data_dir)
    rows, codes = stored_orders(spark, data_dir, root, spec, seed)
    train = materialize(stratified_folds(rows.where(F.col("split") == "train"), KEY, LABEL, "h", k), os.path.join(root, "folds"))
    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(lambda f: fit_design(spec, train, codes, F.col("fold") != f, os.path.join(root, f"fold-{f}"), ["fold"]), range(k)))


def _with_tfidf(design: OrderDesign, max_terms: int | None = None) -> tuple[DataFrame, object]:
    """Add a TF-IDF vector (``tfidf``) fitted on training rows."""
    table = design.table.withColumn("terms", word_terms(TEXT))
    vec = TfidfFeatures("terms", "tfidf", max_terms).fit(table.where(F.col("split") == "train"), KEY, unique=True)
    return vec.transform(table), vec


def _assemble(design: OrderDesign, scenario: str, table: DataFrame | None = None) -> DataFrame:
    table = table if table is not None else design.table
    cols = design.model.columns(scenario)
    if scenario in ("full", "tfidf"):
        cols = cols + ["tfidf"]
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(table)


def _class_names(design: OrderDesign, code):
    return F.element_at(F.lit(design.labels), code.cast("int") + 1)


def fit_boosted(design: OrderDesign) -> BoostedClasses:
    """Boosted trees for each class against the rest on the scores scenario of the training orders."""
    return fit_boosted_classes(design.split("train"), design.model.columns("scores"), len(design.labels))


def boosted_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees per class against the rest on the scores scenario; probabilities per class code."""
    design = order_design(spark, data_dir, "boosted_multiclass")
    model = fit_boosted(design)
    design.model.save(os.path.join(design.root, "feature_model"))
    model.save(spark, os.path.join(design.root, "classifier"))
    return model.transform(design.split("test"), [KEY]).select(KEY, _class_names(design, argmax(F.col("proba"))).alias("predicted_class"), "proba")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """The most important input features of the boosted order classifier, normalised to sum 1."""
    design = order_design(spark, data_dir, "feature_importance")
    model = fit_boosted(design)
    imp = model.feature_importances()
    total = sum(imp) or 1.0
    rows = sorted(((n, v / total) for n, v in zip(model.columns, imp)), key=lambda r: (-r[1], r[0]))[:top]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def _pad(arr, k: int):
    return F.concat(arr, F.array_repeat(F.lit(0.0), F.greatest(F.lit(k) - F.size(arr), F.lit(0))))


def random_forest(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 12) -> DataFrame:
    """Random forest on the base scenario (coded columns and numeric codes, no text)."""
    design = order_design(spark, data_dir, "random_forest")
    data = _assemble(design, "base")
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, labelCol="target", featuresCol="features", seed=SEED)
    model = rf.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test"))
    proba = _pad(vector_to_array("probability"), len(design.labels))
    return scored.select(KEY, proba.alias("proba")).select(
        KEY, _class_names(design, argmax(F.col("proba"))).alias("predicted_class"), "proba")


def logistic_one_vs_rest(spark: SparkSession, data_dir: str, reg: float = 0.0005, l1: bool = False) -> DataFrame:
    """Regularised logistic regression per class against the rest on TF-IDF of the description."""
    design = order_design(spark, data_dir, "logistic_one_vs_rest")
    table, _ = _with_tfidf(design)
    data = _assemble(design, "tfidf", table)
    train, test = (data.where(F.col("split") == s) for s in ("train", "test"))
    if l1:
        make = lambda: LogisticRegression(regParam=reg, elasticNetParam=1.0, maxIter=30, tol=1e-4)
        scored = OneVsRest(make, len(design.labels), normalize=False).fit(train).transform(test)
    else:
        margins = fit_linear_classes(train, len(design.labels), reg, iterations=30, tolerance=1e-4).transform(test, [KEY])
        scored = margins.withColumn("proba", F.transform("margins", lambda m: 1 / (1 + F.exp(-m)))).withColumn("prediction", argmax(F.col("proba")))
    return scored.select(KEY, _class_names(design, F.col("prediction")).alias("predicted_class"),
                         F.element_at("proba", F.col("prediction") + 1).alias("score"))


def linear_svm(spark: SparkSession, data_dir: str, reg: float = 0.001) -> DataFrame:
    """Linear support-vector classifiers per class against the rest on TF-IDF of the description."""
    design = order_design(spark, data_dir, "linear_svm")
    table, _ = _with_tfidf(design)
    data = _assemble(design, "tfidf", table)
    model = fit_linear_classes(data.where(F.col("split") == "train"), len(design.labels), reg, hinge=True, iterations=30, tolerance=1e-4)
    scored = model.transform(data.where(F.col("split") == "test"), [KEY]).withColumn("prediction", argmax(F.col("margins")))
    return scored.select(KEY, _class_names(design, F.col("prediction")).alias("predicted_class"),
                         F.element_at("margins", F.col("prediction") + 1).alias("margin"))


def neural_classifier(spark: SparkSession, data_dir: str, hidden=(64, 32), iterations: int = 200) -> DataFrame:
    """Feed-forward network on the scores scenario, inputs standardised on training rows."""
    design = order_design(spark, data_dir, "neural_classifier")
    data = _assemble(design, "scores").withColumnRenamed("features", "raw_features")
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="raw_features", outputCol="features").fit(
        data.where(F.col("split") == "train"))
    data = scaler.transform(data)
    width = len(design.model.columns("scores"))
    mlp = MultilayerPerceptronClassifier(layers=[width, *hidden, len(design.labels)], maxIter=iterations,
                                         labelCol="target", seed=SEED)
    model = mlp.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test"))
    proba = vector_to_array("probability")
    return scored.select(KEY, proba.alias("proba")).select(
        KEY, _class_names(design, argmax(F.col("proba"))).alias("predicted_class"), "proba")


def _record_metrics(spark: SparkSession, scored: DataFrame, model_name: str, table: str | None = None) -> None:
    """Append test kappa and accuracy with a run time to the metrics table."""
    scored = scored.withColumn("_all", F.lit(1))
    acc = M.accuracy(scored, ["_all"], "target", "pred")
    kappa = M.cohen_kappa(scored, ["_all"], "target", "pred")
    row = acc.join(kappa, "_all").select(F.lit(model_name).alias("model"), "n", "accuracy", "kappa",
                                      F.current_timestamp().alias("run_at"))
    row.write.mode("append").parquet(table or os.path.join(work_dir(spark), "tables", "order_model_metrics"))


def train_order_classifier(spark: SparkSession, data_dir: str, trees: int = 60, depth: int = 14) -> DataFrame:
    """Random forest on the scores scenario; saves the model with its lexicon and codes, records metrics."""
    design = order_design(spark, data_dir, "train_order_classifier")
    data = _assemble(design, "scores")
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, labelCol="target", featuresCol="features", seed=SEED)
    model = rf.fit(data.where(F.col("split") == "train"))
    design.model.save(os.path.join(design.root, "feature_model"))
    model.write().save(os.path.join(design.root, "classifier"))
    scored = model.transform(data.where(F.col("split") == "test")).withColumn(
        "pred", F.col("prediction").cast("int")).cache()
    _record_metrics(spark, scored, "random_forest_scores")
    out = scored.select(KEY, _class_names(design, F.col("pred")).alias("predicted_class"))
    return out


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save (classifier, codes, lexicon, word lists, scaling), reload and rescore the test orders; compare both."""
    design = order_design(spark, data_dir, "model_roundtrip")
    data = _assemble(design, "scores")
    model = RandomForestClassifier(numTrees=30, maxDepth=10, labelCol="target", seed=SEED).fit(
        data.where(F.col("split") == "train"))
    fm_path, clf_path = os.path.join(design.root, "feature_model"), os.path.join(design.root, "classifier")
    design.model.save(fm_path)
    model.write().save(clf_path)
    save_json(spark, {"scenario": "scores", "columns": design.model.columns("scores")},
              os.path.join(design.root, "manifest"))
    test_raw = orders(spark, data_dir, [TEXT, LABEL, *CODED_COLUMNS, *NUMERIC_CODES]).join(
        design.split("test").select(KEY), KEY, "left_semi")
    before = model.transform(data.where(F.col("split") == "test")).select(
        KEY, F.col("prediction").cast("int").alias("before"))
    loaded_fm = OrderFeaturesModel.load(spark, fm_path)
    loaded_clf = RandomForestClassificationModel.load(clf_path)
    cols = load_json(spark, os.path.join(design.root, "manifest"))["columns"]
    rebuilt = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(
        loaded_fm.transform(test_raw))
    after = loaded_clf.transform(rebuilt).select(KEY, F.col("prediction").cast("int").alias("after"))
    both = before.join(after, KEY)
    return both.select(KEY, _class_names(design, F.col("before")).alias("predicted_class"),
                       _class_names(design, F.col("after")).alias("reloaded_class"),
                       (F.col("before") == F.col("after")).alias("same"))


def prepare_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table of all current orders, fitted on the training split."""
    design = order_design(spark, data_dir, "prepare_order_features", labelled_only=False)
    return design.table
