"""Dealing documents into shards of a limited size by extendible hashing.

A directory is indexed by the first bits of a document's hash. A bucket over the byte limit is split on one more bit,
and only such buckets are, until each fits. Sizes at all depths come from one grouping of small cells; only documents
in cells that are still too large are looked at one by one, down to the last bit.

Documents of over the limit can't be split and get shards of their own. Rows equal in id and text have equal hashes;
if they don't fit together, they are dealt over numbered pages. Null texts have no bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.common import whole_text
from tesoro.session import run_dir

BITS = 63


def hash_prefix(name: str = "hash", depth: str = "depth") -> Column:
    """The first ``depth`` bits of the 63-bit hash in column ``name``, as a number."""
    return F.expr(f"shiftright({name}, {BITS} - {depth})")


def split_buckets(units: DataFrame, limit: int, depths: range) -> DataFrame:
    """``unit`` and the smallest of ``depths`` at which the bucket around it fits, with the bucket's bytes; null if none does."""
    levels = units.select("unit", "hash", "bytes", F.explode(F.sequence(F.lit(depths.start), F.lit(depths.stop - 1))).alias("depth"))
    levels = levels.select("unit", "bytes", "depth", hash_prefix().alias("prefix"))
    fitting = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    chosen = levels.join(fitting, ["depth", "prefix"]).groupBy("unit").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("bucket"))
    return units.join(chosen, "unit", "left").select("unit", "bucket.*")


def assign_shards(spark: SparkSession, docs: DataFrame, limit: int) -> DataFrame:
    """``doc_id, shard, depth, n_bytes, shard_bytes`` for every row of ``docs``. A shard is named by its hash prefix in bits."""
    path = run_dir(spark, "document-sizes")
    text = whole_text()
    docs.select("doc_id", F.shiftrightunsigned(F.xxhash64("doc_id", text), 1).alias("hash"), F.octet_length(text).cast("bigint").alias("n_bytes")).write.parquet(path)
    rows = spark.read.parquet(path)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    fine = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + 4)  # cells of about a sixteenth of a shard

    cell = F.shiftright("hash", BITS - fine)
    cells = rows.groupBy(cell.alias("unit")).agg(F.sum("n_bytes").alias("bytes")).withColumn("hash", F.shiftleft("unit", BITS - fine))
    by_cell = split_buckets(cells, limit, range(fine + 1)).withColumnRenamed("unit", "cell")
    placed = rows.withColumn("cell", cell).join(by_cell, "cell")
    fits = placed.where("depth IS NOT NULL").select("doc_id", "n_bytes", "depth", "prefix", "shard_bytes", F.lit(None).cast("string").alias("page"))

    left = placed.where("depth IS NULL").select("doc_id", "hash", "n_bytes")
    single = left.groupBy("hash").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("copies")).withColumn("unit", F.col("hash"))
    deeper = split_buckets(single, limit, range(fine + 1, BITS + 1)).join(single.select("unit", "copies"), "unit")
    deep = left.join(deeper, F.col("hash") == F.col("unit"))
    split = deep.where("depth IS NOT NULL").select("doc_id", "n_bytes", "depth", "prefix", "shard_bytes", F.lit(None).cast("string").alias("page"))

    # equal rows: so many of them fill a page; they are first dealt at random into parts of about a page
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("n_bytes"))).cast("bigint")
    parts = deep.where("depth IS NULL").withColumn("each", each).withColumn(
        "part", F.expr("pmod(monotonically_increasing_id(), ceil(copies / each))"))
    page = F.floor((F.row_number().over(Window.partitionBy("hash", "part").orderBy("n_bytes")) - 1) / F.col("each"))
    paged = parts.withColumn("page", F.concat_ws(".", F.col("part").cast("string"), page.cast("string")))
    paged = paged.withColumn("shard_bytes", F.sum("n_bytes").over(Window.partitionBy("hash", "page")))
    paged = paged.select("doc_id", "n_bytes", F.lit(BITS).alias("depth"), F.col("hash").alias("prefix"), "shard_bytes", "page")

    bits = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return fits.unionByName(split).unionByName(paged).select(
        "doc_id", F.concat_ws("-", F.concat(F.lit("s"), bits), "page").alias("shard"), "depth", "n_bytes", "shard_bytes")


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` under ``path``, a new folder, with one folder for each shard. Ids must be unique."""
    names = shards.select(F.col("doc_id").alias("shard_doc_id"), "shard")
    (docs.join(names, F.col("doc_id").eqNullSafe(F.col("shard_doc_id"))).drop("shard_doc_id")
     .repartition("shard").write.partitionBy("shard").parquet(path))
