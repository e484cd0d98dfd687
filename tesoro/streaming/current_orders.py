"""Current orders maintained from order exports read as a stream.

A stateful streaming aggregate keeps, per order, the version with the
greatest ``exported_at`` and the set of version times seen (no watermark:
versions are never dropped for lateness, however late they arrive). Each
micro-batch's updated orders are appended, with the batch id, to a Parquet
change table through ``foreachBatch``; an optional ``enrich`` step (for
example classification against a fixed lexicon) runs on those rows first.

Restarts resume from the checkpoint (state and source offsets). A batch
replayed after a failure appends the same rows again, which is harmless:
readers resolve each order to its row with the most versions and the latest
time, so no version is counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tesoro.sources.tables import ORDER_KEY, VERSION_TIME, nan_to_null


def current_order_updates(versions: DataFrame, columns: Sequence[str], key: str = ORDER_KEY,
                          version_col: str = VERSION_TIME) -> DataFrame:
    """Streaming aggregate: per key the latest version's ``columns`` and ``n_versions``."""
    payload = F.struct(*[F.col(c) for c in [version_col, *columns]])
    agg = versions.groupBy(key).agg(F.max_by(payload, F.col(version_col)).alias("_v"),
                                    F.size(F.collect_set(version_col)).alias("n_versions"))
    return agg.select(key, *[F.col(f"_v.{c}").alias(c) for c in [version_col, *columns]],
                      F.col("n_versions").cast("int"))


def run_current_orders(spark: SparkSession, source: str, schema: StructType, changes_path: str,
                       checkpoint: str, columns: Sequence[str],
                       enrich: Callable[[DataFrame], DataFrame] | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Process all available input of ``source`` (Parquet files) and stop; resumable from ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = current_order_updates(reader.parquet(source), columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch) if enrich is not None else batch
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes_path)

    query = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def resolve_current(spark: SparkSession, changes_path: str, key: str = ORDER_KEY,
                    version_col: str = VERSION_TIME) -> DataFrame:
    """One row per key from the change table: most versions seen, then latest version time."""
    changes = spark.read.parquet(changes_path)
    cols = [c for c in changes.columns if c not in (key, "batch_id")]
    best = changes.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("n_versions", version_col)).alias("_c"))
    out = best.select(key, "_c.*")
    if "monto" in out.columns:
        out = out.withColumn("monto", nan_to_null(F.col("monto")))
    return out


def stream_paths(root: str) -> tuple[str, str]:
    """Change-table and checkpoint folders of a stream rooted at ``root``."""
    return os.path.join(root, "changes"), os.path.join(root, "checkpoint")
