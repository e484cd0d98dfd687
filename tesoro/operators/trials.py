"""Trial logs of parameter searches: best trials, history, resumption and artifacts.

A trial log is an append-only table ``(trial_id, study, trial, state,
direction, value, params, user_attrs, ...)``; a resumed run may log a trial
twice as an exact copy, so every reader deduplicates first. All per-study
work is grouped by study, so many studies are scored in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FINISHED = ("COMPLETE", "PRUNED", "FAIL")


def completed(trials: DataFrame) -> DataFrame:
    """Distinct COMPLETE trials with a value."""
    return trials.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull()).dropDuplicates()


def signed_value(direction: str = "direction", value: str = "value"):
    """The value oriented so that larger is better."""
    return F.when(F.col(direction) == "minimize", -F.col(value)).otherwise(F.col(value))


def best_trials(trials: DataFrame) -> DataFrame:
    """Per study the best completed trial (ties to the smaller trial number), as one aggregate."""
    done = completed(trials)
    order = F.struct(-signed_value(), F.col("trial"))
    return done.groupBy("study").agg(F.min_by(F.struct(*[F.col(c) for c in done.columns if c != "study"]),
                                              order).alias("b")).select("study", "b.*")


def search_history(trials: DataFrame) -> DataFrame:
    """Per study and finished trial, its value and the best value at or before it."""
    done = completed(trials).select("study", "trial", "direction", "value")
    upto = Window.partitionBy("study").orderBy("trial").rowsBetween(Window.unboundedPreceding, 0)
    best = F.when(F.col("direction") == "minimize", F.min("value").over(upto)).otherwise(F.max("value").over(upto))
    return done.select("study", "trial", "value", best.alias("best_so_far"))


def trials_to_run(trials: DataFrame, n_planned: int) -> DataFrame:
    """Per study the trial numbers in ``0..n_planned-1`` not finished, with the reason."""
    log = trials.dropDuplicates()
    status = log.groupBy("study", "trial").agg(
        F.max(F.col("state").isin(*FINISHED).cast("int")).alias("done"),
        F.max((F.col("state") == "RUNNING").cast("int")).alias("running"))
    studies = log.select("study").distinct()
    planned = studies.select("study", F.explode(F.sequence(F.lit(0), F.lit(n_planned - 1))).alias("trial"))
    joined = planned.join(status, ["study", "trial"], "left")
    todo = joined.where(F.coalesce(F.col("done"), F.lit(0)) == 0)
    return todo.select("study", F.col("trial").cast("int"),
                       F.when(F.col("running") == 1, "running").otherwise("missing").alias("reason"))


def first_artifact(best: DataFrame, artifacts: DataFrame, prefix: str) -> DataFrame:
    """Per study, the earliest artifact of its best trial whose file name starts with ``prefix``."""
    hits = artifacts.where(F.col("file_name").startswith(prefix))
    joined = best.select("study", "trial").join(hits, ["study", "trial"])
    return joined.groupBy("study", "trial").agg(
        F.min_by(F.struct("artifact_id", "file_name"), F.struct("stored_at", "artifact_id")).alias("a")
    ).select("study", "trial", "a.artifact_id", "a.file_name")
