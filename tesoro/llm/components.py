"""Connected components of links between documents, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tesoro.session import run_dir


def link_state(edges: DataFrame) -> Row:
    """Number and checksum of the links ``v, u``. The sum is exact, so it is the same in whatever order rows are added up."""
    return edges.agg(F.count("*").alias("links"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)")).alias("checksum")).first()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots; a root is its component's smallest node.

    Each turn first ties a node's larger neighbours to its smallest one, then its smaller neighbours too, until
    nothing moves. A node with very many neighbours only ever takes part in a minimum and a join.
    """
    path = run_dir(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    before, turn = None, 0
    while True:
        edges.write.parquet(f"{path}/{turn}")
        edges = spark.read.parquet(f"{path}/{turn}")
        state = link_state(edges)
        if state == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        root = large.groupBy("v").agg(F.min("u").alias("m"))
        moved = large.join(root, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = moved.unionByName(root.select("v", F.col("m").alias("u"))).distinct()
