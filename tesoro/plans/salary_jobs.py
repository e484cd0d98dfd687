"""Salary-flag classifiers of ledger entries (binary task)."""

from __future__ import annotations

import os

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators import encoders as E
from tesoro.operators.splits import holdout_split
from tesoro.operators.vectorize import TfidfFeatures, word_terms
from tesoro.session import run_dir
from tesoro.sources.tables import read_table

KEY = "entry_id"
LABEL = "sueldo"
CATEGORICAL = ("tipo_cpbte", "clase_registro", "clase_gasto")
SCORES = ("pesos", "pesos_cuentas")
NULL_VALUE = "<null>"
SEED = 12345


def salary_design(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[DataFrame, list, list]:
    """Labelled entries with ``split``, dummy columns fitted on training rows, and the column groups."""
    df = read_table(spark, data_dir, "salary_entries").where(F.col(LABEL).isNotNull())
    df = df.select(KEY, LABEL, "glosa", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_VALUE)).alias(c)
                                          for c in CATEGORICAL], *[F.col(c).cast("double") for c in SCORES])
    df = holdout_split(df, KEY, seed)
    cats = E.categories(df.where(F.col("split") == "train"), CATEGORICAL)
    table = df.select("*", *E.dummy_columns(cats)).withColumn("label", F.col(LABEL).cast("double"))
    dummies = [name for _, _, name in E.dummy_slots(cats)]
    return table, dummies, list(SCORES)


def _fit_score(est, table: DataFrame, cols: list) -> DataFrame:
    data = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(table)
    model = est.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test"))
    p = vector_to_array("probability")[1]
    return scored.select(KEY, p.alias("p_salary")), model


def gradient_boosting(spark: SparkSession, data_dir: str, rounds: int = 50, rate: float = 0.1) -> DataFrame:
    """Depth-3 boosted trees on the coded columns and the ready-made scores."""
    table, dummies, scores = salary_design(spark, data_dir)
    gbt = GBTClassifier(maxDepth=3, maxIter=rounds, stepSize=rate, seed=SEED)
    out, _ = _fit_score(gbt, table, dummies + scores)
    return out.select(KEY, "p_salary", (F.col("p_salary") >= 0.5).cast("int").alias("predicted"))


def salary_random_forest(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 8) -> DataFrame:
    """Random forest with and without the ready-made score columns."""
    table, dummies, scores = salary_design(spark, data_dir)
    parts = []
    for variant, cols in (("with_scores", dummies + scores), ("without_scores", dummies)):
        rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED)
        out, _ = _fit_score(rf, table.cache(), cols)
        parts.append(out.select(F.lit(variant).alias("variant"), KEY, "p_salary"))
    return parts[0].unionByName(parts[1])


def salary_flag_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees on coded columns, scores and the words of the gloss; saves the models and the test predictions."""
    table, dummies, scores = salary_design(spark, data_dir)
    table = table.withColumn("terms", word_terms("glosa"))
    words = TfidfFeatures("terms", "glosa_words").fit(table.where(F.col("split") == "train"), KEY)
    gbt = GBTClassifier(maxDepth=3, maxIter=60, stepSize=0.1, seed=SEED)
    out, model = _fit_score(gbt, words.transform(table), dummies + scores + ["glosa_words"])
    root = out_dir or run_dir(spark, "salary_flag_classifier")
    words.write().save(os.path.join(root, "gloss_words"))
    model.write().save(os.path.join(root, "model"))
    preds = out.select(KEY, "p_salary", (F.col("p_salary") >= 0.5).cast("int").alias("predicted"))
    preds.write.mode("errorifexists").parquet(os.path.join(root, "test_predictions"))
    return spark.read.parquet(os.path.join(root, "test_predictions"))
