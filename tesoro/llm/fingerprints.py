"""Document fingerprints that keep a fixed fraction of a text's shingle hashes.

A fingerprint holds every hash of a three-word shingle below a fixed share of the hash range. Fingerprints of parts
merge by union, and texts of very different length compare fairly, as both keep the same hashes of what they share.
A text too short to leave ``FLOOR`` hashes below that limit keeps its ``FLOOR`` smallest instead; two fingerprints
are compared below the lower of their limits.

Null texts count as empty and have an empty fingerprint; two empty fingerprints are alike (1.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.common import bind, shingle_hashes, split_words, whole_text
from tesoro.session import run_dir

SHINGLE = 3
SCALE = 16
FLOOR = 16
LEAST, MOST = -(1 << 63), (1 << 63) - 1
LIMIT = LEAST + (1 << 64) // SCALE


def sketch(text: Column) -> Column:
    """The fingerprint of ``text`` as a sorted array of longs."""
    def kept(hashes: Column) -> Column:
        return bind(F.array_distinct(F.filter(hashes, lambda h: h < F.lit(LIMIT))), lambda low: F.when(
            F.size(low) >= FLOOR, F.sort_array(low)).otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, FLOOR)))

    return bind(shingle_hashes(split_words(text), SHINGLE), kept)


def _limit(s: Column) -> Column:
    return F.when(F.size(s) < FLOOR, F.lit(MOST)).otherwise(F.greatest(F.lit(LIMIT), F.element_at(s, -1)))


def _compare(a: Column, b: Column, of: Column, both: Column) -> Column:
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(F.coalesce(F.try_divide(both, of), F.lit(0.0)).cast("double"))


def _below_common_limit(a: Column, b: Column, body) -> Column:
    return bind(F.least(_limit(a), _limit(b)), lambda top: bind(F.filter(a, lambda h: h <= top), lambda x: bind(
        F.filter(b, lambda h: h <= top), lambda y: body(x, y, F.size(F.array_intersect(x, y))))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have."""
    return _below_common_limit(a, b, lambda x, y, both: _compare(a, b, F.size(x) + F.size(y) - both, both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too."""
    return _below_common_limit(a, b, lambda x, y, both: _compare(a, b, F.least(F.size(x), F.size(y)), both))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, from theirs."""
    return bind(F.least(_limit(a), _limit(b)), lambda top: F.sort_array(F.filter(F.array_union(a, b), lambda h: h <= top)))


def fingerprint_text(s: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def keyed(docs: DataFrame) -> DataFrame:
    """``id, tie, text``: equal ``id`` and ``tie`` only where a row repeats another's id and text. Null ids come first, as the least number."""
    text = whole_text()
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LEAST)).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))


def successors(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For each key of ``rows``: ``n_chars`` and the key that follows in ascending order; the first follows the last.

    Ordered by range: each partition finds its own successors, then takes its last one's from the next partition.
    The ranges are written once, as a second evaluation could cut them differently.
    """
    path = run_dir(spark, "document-order")
    (rows.select("id", "tie", F.char_length("text").cast("bigint").alias("n_chars")).distinct().repartitionByRange("id", "tie")
     .select("*", F.spark_partition_id().alias("part")).write.parquet(path))
    ordered = spark.read.parquet(path)
    key = F.struct("id", "tie")
    within = ordered.select("*", F.lead(key).over(Window.partitionBy("part").orderBy("id", "tie")).alias("next"))
    # one row for each partition that has any
    first = ordered.groupBy("part").agg(F.min(key).alias("first"))
    ring = Window.orderBy("part")
    after = first.select(F.col("part").alias("of"), F.coalesce(F.lead("first").over(ring), F.first("first").over(ring)).alias("after"))
    return within.join(after, F.col("part") == F.col("of")).select("id", "tie", "n_chars", F.coalesce("next", "after").alias("next"))


def compare_with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document beside an edited copy, whose last quarter is the start of the next document, and beside that document.

    Returns ``doc_id, text, edited_text`` and the sketches ``own, edited, following``.
    """
    rows = keyed(docs)
    order = successors(spark, rows).select(F.col("id").alias("of_id"), F.col("tie").alias("of_tie"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"),
                                           F.col("next.id").alias("id"), F.col("next.tie").alias("tie"))
    # only the part of the next text that is needed moves on to the document before it
    starts = (order.join(rows, ["id", "tie"])
              .select(F.col("of_id").alias("id"), F.col("of_tie").alias("tie"), "quarter", F.expr("left(text, quarter)").alias("start"), sketch(F.col("text")).alias("following"))
              .dropDuplicates(["id", "tie"]))
    edited = F.concat(F.expr("left(text, char_length(text) - quarter)"), F.col("start"))
    both = rows.join(starts, ["id", "tie"]).select(F.expr(f"nullif(id, {LEAST + 1} - 1)").alias("doc_id"), "text", edited.alias("edited_text"), "following")
    return both.select("*", sketch(F.col("text")).alias("own"), sketch(F.col("edited_text")).alias("edited"))
