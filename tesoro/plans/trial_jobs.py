"""Jobs over the tuning log: best trials, leaderboard, history, resumption and artifacts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.operators import trials as TR
from tesoro.session import run_dir
from tesoro.sources.tables import read_table


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trials")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best finished trial of each study by its value and direction."""
    return TR.best_trials(_trials(spark, data_dir)).select("study", "trial", "value", "params")


def best_trial_artifact(spark: SparkSession, data_dir: str, prefix: str = "predicciones") -> DataFrame:
    """The earliest stored artifact of each study's best trial with a file-name prefix."""
    best = TR.best_trials(_trials(spark, data_dir))
    return TR.first_artifact(best, read_table(spark, data_dir, "trial_artifacts"), prefix)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies ranked by the test score recorded with their best trial."""
    best = TR.best_trials(_trials(spark, data_dir))
    test = F.get_json_object("user_attrs", "$.test_score").try_cast("double")
    scored = best.select("study", "trial", F.col("params").alias("best_params"),
                         F.col("value").alias("validation_score"), test.alias("test_score"))
    order = Window.orderBy(F.desc_nulls_last("test_score"), "study")
    return scored.select(F.row_number().over(order).cast("int").alias("rank"), "study", "trial", "best_params",
                         "validation_score", "test_score")


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, each finished trial's value and the best value so far."""
    return TR.search_history(_trials(spark, data_dir))


def resume_trials(spark: SparkSession, data_dir: str, n_planned: int = 100, queue_path: str | None = None) -> DataFrame:
    """Trials of each study still to run after a stop, repeats in the log counted once.

    They are appended to the queue at ``queue_path`` (a new one by default), from which workers take them.
    """
    path, batch = queue_path or os.path.join(run_dir(spark, "trials"), "queue"), uuid.uuid4().hex
    TR.trials_to_run(_trials(spark, data_dir), n_planned).withColumn("batch", F.lit(batch)).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("batch") == batch).drop("batch")
