"""The current-orders table: one row per order, its latest exported version.

A snapshot folder ``snapshot-<seq>-<id>`` holds two Parquet datasets:
``current``, one row per order with the version of greatest ``exported_at``,
and ``versions``, the distinct ``(order_id, exported_at)`` pairs seen. A merge
keeps the newest version per order (a version older than the stored one
never replaces it) and takes the set union of the pairs, so merging a batch
twice, merging batches in any order, or re-running a merge after a stop
yields the same table. Version counts are a map-side-combined count over
the pair table, so an order with very many versions never gathers them into
one row or one task.

Every merge writes a complete new snapshot; a snapshot counts once both
datasets carry Spark's commit marker (``_SUCCESS``), and readers take the
highest committed sequence. Nothing is overwritten or deleted, so a stopped
merge leaves the previous snapshot current; pruning old snapshots is left to
the table's owner.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.sources.tables import ORDER_KEY, VERSION_TIME, latest_versions, nan_to_null

_SNAPSHOT = re.compile(r"^snapshot-(\d+)-[0-9a-f]+$")
PARTS = ("versions", "current")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(seq, path)`` of committed snapshots under ``root``, ascending."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and all(fs.exists(jpath(jpath(status.getPath(), part), "_SUCCESS")) for part in PARTS):
            out.append((int(m.group(1)), status.getPath().toString()))
    return sorted(out)


def version_counts(versions: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """``(key, n_versions)`` from a table of distinct ``(key, version)`` pairs."""
    return versions.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_versions"))


def _read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    current = spark.read.parquet(f"{path}/current")
    counts = version_counts(spark.read.parquet(f"{path}/versions"))
    return current.join(counts, ORDER_KEY, "left").withColumn("n_versions", F.coalesce("n_versions", F.lit(0)))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed snapshot with ``n_versions`` per order, or None when the table has none."""
    snaps = committed_snapshots(spark, root)
    return _read_snapshot(spark, snaps[-1][1]) if snaps else None


def merge(stored: tuple[DataFrame, DataFrame] | None, batch: DataFrame, key: str = ORDER_KEY,
          version_col: str = VERSION_TIME) -> tuple[DataFrame, DataFrame]:
    """``(current, versions)`` after merging raw ``batch`` versions into the stored pair of tables."""
    pairs = batch.select(key, version_col).where(F.col(version_col).isNotNull())
    rows = batch
    if stored is not None:
        old_current, old_versions = stored
        rows = old_current.unionByName(batch.select(*old_current.columns))
        pairs = old_versions.unionByName(pairs)
    return latest_versions(rows, key=key, version_col=version_col), pairs.distinct()


def upsert(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge ``batch`` into the table at ``root`` and commit a new snapshot; returns it as read back."""
    snaps = committed_snapshots(spark, root)
    stored = None
    if snaps:
        path = snaps[-1][1]
        stored = (spark.read.parquet(f"{path}/current"), spark.read.parquet(f"{path}/versions"))
    seq = snaps[-1][0] + 1 if snaps else 0
    current, versions = merge(stored, batch)
    target = f"{root.rstrip('/')}/snapshot-{seq:08d}-{uuid.uuid4().hex[:12]}"
    versions.write.mode("errorifexists").parquet(f"{target}/versions")
    current.write.mode("errorifexists").parquet(f"{target}/current")
    return _read_snapshot(spark, target)


def current_view(table: DataFrame) -> DataFrame:
    """Public view of a current-orders table: amounts with NaN as null and the amendment flag."""
    out = table.withColumn("monto", nan_to_null(F.col("monto"))) if "monto" in table.columns else table
    return out.withColumn("is_amended", F.col("n_versions") > 1)
