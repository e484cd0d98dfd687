"""Dropping lines that many documents share.

Lines are exploded with their position, normalised and hashed. Hashes found in enough documents lose all their
lines, except in the document with the greatest id that has one; what stays is put together again by position.
Only hashes and ids are grouped and joined, so a line that every document has costs a few bytes for each. The few lines
that make up a large part of all are looked up where they lie; only the others are shuffled to be joined.

Null texts count as one empty line. Rows that repeat an id count as one document for the threshold; each loses its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.common import SPACE_CHARS, ascii_lower, bind, whole_text
from tesoro.session import run_dir


def line_keys(text: Column, min_chars: int) -> Column:
    """``array<struct<pos, hash, check>>`` of the lines whose normalised form has at least ``min_chars`` characters."""
    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line, i: F.struct(i.alias("pos"), F.btrim(line, F.lit(SPACE_CHARS)).alias("key")))
    return F.transform(F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars),
                       lambda x: F.struct(x["pos"].alias("pos"), F.xxhash64(x["key"]).alias("hash"), F.hash(x["key"]).alias("check")))


def shared_lines(spark: SparkSession, docs: DataFrame, min_documents: int, min_chars: int, frequent: int, with_last: bool) -> DataFrame:
    """``doc_id`` and ``drop``, the positions of its lines to drop, for the documents that have any.

    ``with_last`` adds ``last``, the positions of shared lines that stay in this document only, and the documents that have such lines.

    A line is frequent if one in ``frequent`` of all rows has it, so there are at most as many such lines.
    """
    path = run_dir(spark, "line-hashes")
    docs.select("doc_id", F.explode(line_keys(whole_text(), min_chars)).alias("line")).select("doc_id", "line.*").write.parquet(path)
    lines = spark.read.parquet(path)
    (lines.select("hash", "check", "doc_id").distinct().groupBy("hash", "check")
     .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper")).where(F.col("documents") >= min_documents)
     .write.parquet(f"{path}-shared"))
    common, key = spark.read.parquet(f"{path}-shared"), ["hash", "check"]
    is_frequent = F.col("documents") * frequent >= lines.count()
    top = F.broadcast(common.where(is_frequent).select(*key, "keeper"))  # at most ``frequent`` rows
    others = lines.join(top.select(*key), key, "left_anti").join(common.where(~is_frequent).select(*key, "keeper"), key)
    placed, is_last = lines.join(top, key).unionByName(others), F.col("doc_id").eqNullSafe(F.col("keeper"))
    if with_last:
        return placed.groupBy("doc_id").agg(F.collect_set(F.when(~is_last, F.col("pos"))).alias("drop"), F.collect_set(F.when(is_last, F.col("pos"))).alias("last"))
    return placed.where(~is_last).groupBy("doc_id").agg(F.collect_set("pos").alias("drop"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, min_documents: int = 3, min_chars: int = 20, frequent: int = 1000,
                      with_last: bool = False) -> DataFrame:
    """``docs`` as a struct ``row``, with ``n_lines``, ``n_dropped`` and the text that stays as ``kept_text``.

    ``with_last`` adds ``last_lines``: the shared lines that only this document still has, or null.
    """
    drops = shared_lines(spark, docs, min_documents, min_chars, frequent, with_last).withColumnRenamed("doc_id", "drop_id")
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))

    def kept(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drop"))
        return F.struct(F.size(lines).cast("bigint").alias("n_lines"), F.size("drop").cast("bigint").alias("n_dropped"),
                        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n").alias("kept_text"))

    whole = F.struct((F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
                     F.lit(0).cast("bigint").alias("n_dropped"), text.alias("kept_text"))
    joined = rows.join(drops, F.col("row_id").eqNullSafe(F.col("drop_id")), "left")
    out = F.when(F.col("drop").isNull(), whole).otherwise(bind(F.split(text, "\n"), kept)).alias("out")
    if with_last:
        last = bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(F.sort_array("last"), lambda i: F.get(lines, i)), "\n"))
        return joined.select("row", out, F.when(F.size("last") > 0, last).alias("last_lines")).select("row", "out.*", "last_lines")
    return joined.select("row", out).select("row", "out.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, with_last: bool = False, **limits: int) -> DataFrame:
    """``docs`` with the shared lines gone from ``text``, in the same columns. Null texts stay null.

    ``with_last`` adds the shared lines that only this document still has as a last column, ``last_lines`` or a longer name if that is taken.
    """
    out = drop_shared_lines(spark, docs, with_last=with_last, **limits)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    name, taken = "last_lines", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return out.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns], *[F.col("last_lines").alias(name)] * with_last)
