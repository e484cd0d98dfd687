"""Current orders: batch upsert is idempotent and order-free; the stream restarts without double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tesoro.sources.tables import latest_versions, nan_to_null, read_table
from tesoro.streaming.current_orders import resolve_current, run_current_orders, stream_paths


def _odd(data_root):
    return os.path.join(data_root, "odd")


def test_stream_restart_gives_the_batch_result(spark, data_root):
    raw = read_table(spark, _odd(data_root), "payment_orders")
    work = tempfile.mkdtemp(prefix="tesoro-stream-")
    source = os.path.join(work, "exports")
    # the odd table split into export files by hash of the order id, newest versions first
    parts = raw.withColumn("part", F.abs(F.hash("order_id", "exported_at")) % 4)
    for p in range(4):
        parts.where(F.col("part") == p).drop("part").orderBy(F.desc("exported_at")).write.parquet(
            os.path.join(source, f"batch={p}"))
    changes, checkpoint = stream_paths(os.path.join(work, "stream"))
    first = [os.path.join(source, f"batch={p}") for p in (0, 1)]
    glob = os.path.join(source, "batch=*", "*.parquet")
    staged = os.path.join(work, "staged")
    for p in first:
        os.makedirs(staged, exist_ok=True)
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(staged, f"{os.path.basename(p)}-{f}"))
    run_current_orders(spark, staged, raw.schema, changes, checkpoint, ["class", "monto"], max_files_per_trigger=1)
    for p in (2, 3):
        src = os.path.join(source, f"batch={p}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(staged, f"batch={p}-{f}"))
    run_current_orders(spark, staged, raw.schema, changes, checkpoint, ["class", "monto"], max_files_per_trigger=1)
    got = sorted(tuple(r) for r in resolve_current(spark, changes).select(
        "order_id", "exported_at", "class", "monto", "n_versions").collect())
    cur = latest_versions(raw, ["class", "monto"], with_counts=True).withColumn("monto", nan_to_null(F.col("monto")))
    expected = sorted(tuple(r) for r in cur.select("order_id", "exported_at", "class", "monto", "n_versions").collect())
    assert got == expected
    del glob
