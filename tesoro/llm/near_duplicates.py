"""Near-duplicate documents by SetSketch registers.

A document's word shingles are hashed, and for each of many hash functions the smallest value is kept, rounded down
to an exponentially spaced register. Registers of parts merge by maximum, and two documents agree in a register about
as often as their sets agree. Documents that share a band of registers are candidates. For these, the likelihood
of all registers together tells whether the similarity can be high enough, and links are then confirmed on the full sets.

Groups of copies may be very large, so pairs are never listed. Documents with equal sets are one class from the start.
The others are first compared in blocks with the smallest document they share a band with; then only bands whose
documents still lie in different groups are compared, again in blocks. Blocks return no more links than they have documents.

Null and blank texts have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.components import components
from tesoro.llm.word_arrays import WordArrays, byte_table, mixed, shingle_sets, some_at_a_time
from tesoro.session import run_dir

WORDS = byte_table(b" \t\n\x0b\f\r")
GROWTH = 1.001  # ratio of neighbouring register limits
RATE = 20.0
TOP = (1 << 16) - 1


@dataclass(frozen=True)
class Similarity:
    """Shingle length, least Jaccard similarity in percent, and the sketch: ``bands`` of ``rows`` registers.

    With 26 bands of 4, a pair at 80 % shares no band with a chance of about 1 in 900,000.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 26
    rows: int = 4
    block: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    @property
    def least_estimate(self) -> float:
        """Five standard errors of the estimate below the similarity asked for."""
        j = self.percent / 100
        return max(0.05, j - 5 * (j * (1 - j) / self.registers) ** 0.5)


def registers(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` registers for each set of ``hashes``; sets may not be empty."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    spread, least = np.empty_like(hashes), np.empty((count, len(starts)), np.uint64)
    hashes = mixed(hashes)
    for i, factor in enumerate(factors):
        np.multiply(hashes, factor, out=spread)
        np.minimum.reduceat(spread, starts, out=least[i])
    value = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(GROWTH)) + 20_000, 0, TOP).astype(np.uint16).T


def band_keys(made: np.ndarray, by: Similarity) -> np.ndarray:
    """A number for each band of each row of registers; equal ones mean the same band with equal registers."""
    keys = np.tile(np.arange(by.bands, dtype=np.uint64), (len(made), 1))
    for register in range(by.rows):
        keys = mixed(keys + made[:, register * by.bands:(register + 1) * by.bands] + np.uint64(1))
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, by: Similarity) -> DataFrame:
    """``doc_id, n_shingles, sum1, sum2, registers, bands``: equal sums and sizes mean equal shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in some_at_a_time(batch.column("text"), 1_000_000):
                hashes, first = shingle_sets(WordArrays.of(texts, WORDS), by.shingle)
                size = np.diff(first)
                full = np.flatnonzero(size)
                sums = np.zeros((2, len(size)), np.uint64)
                regs, bands = [b""] * len(size), [[]] * len(size)
                if len(full):
                    sums[0, full] = np.add.reduceat(mixed(hashes + np.uint64(1)), first[full])
                    sums[1, full] = np.add.reduceat(mixed(hashes + np.uint64(2)), first[full])
                    made = registers(hashes, first[full], by.registers)
                    for i, row, keys in zip(full.tolist(), made, band_keys(made, by).tolist()):
                        regs[i], bands[i] = row.tobytes(), keys
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(size, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.array(regs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "sum1", "sum2", "registers", "bands"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, registers binary, bands array<bigint>")


def may_be_similar(regs: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """For each pair of documents, whether the likeliest similarity given all registers is at least ``least``.

    A register of u is the higher one with a chance that depends on what only u has. The likelihood of the counts of
    higher, lower and equal registers has one peak, so its slope at ``least`` tells on which side that lies.
    """
    n = len(regs)
    above = np.zeros((n, n), np.float32)
    for i in range(n):
        above[i] = (regs[i] > regs).sum(1)
    below, equal = above.T, regs.shape[1] - above - above.T
    share = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    other = 1 - share
    top = np.minimum(share / other, other / share)  # no two sets of these sizes are more alike
    j = np.minimum(least, top * 0.999)
    c = (GROWTH - 1) / GROWTH

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, None) * c) / np.log(GROWTH)

    def slope(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        return -by * c / (1 - np.clip(x, 1e-9, None) * c) / np.log(GROWTH)

    own, theirs = share - other * j, other - share * j
    p, q = chance(own), chance(theirs)
    dp, dq = slope(own, other), slope(theirs, share)
    rise = above * dp / p + below * dq / q - equal * (dp + dq) / np.clip(1 - p - q, 1e-9, None)
    return (rise >= 0) & (top >= least)


def common_counts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    _, name, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    column = np.full(len(times), -1)
    column[shared] = np.arange(len(shared))
    column = column[name]
    both = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0):]
    for at in range(0, len(shared), 8192):
        part = order[slice(*np.searchsorted(column[order], [at, at + 8192]))]
        has = np.zeros((n, 8192), np.float32)
        has[owner[part], column[part] - at] = 1
        both += has @ has.T
    return both


def links_in_block(block: pd.DataFrame, by: Similarity) -> pd.DataFrame:
    """Links that connect the documents of one block as its full sets do; none between documents of equal ``root``."""
    block = block.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    regs = np.frombuffer(b"".join(block["registers"]), np.uint16).reshape(len(block), -1)
    group = pd.factorize(block["root"])[0]
    maybe = may_be_similar(regs, block["n_shingles"].to_numpy(float), by.least_estimate) & (group[:, None] != group[None, :])
    rows = np.flatnonzero(maybe.any(1))
    if not len(rows):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    hashes, first = shingle_sets(WordArrays.of(block["text"].iloc[rows].tolist(), WORDS), by.shingle)
    both, size = common_counts(hashes, first).astype(np.int64), np.diff(first)
    linked = maybe[np.ix_(rows, rows)] & (100 * both >= by.percent * (size[:, None] + size[None, :] - both))
    ids, group = block["doc_id"].to_numpy()[rows], group[rows].copy()
    out = []
    for i, j in np.argwhere(np.triu(linked, 1)).tolist():
        if group[i] != group[j]:
            out.append((ids[i], ids[j]))
            group[group == group[j]] = group[i]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_duplicates(spark: SparkSession, docs: DataFrame, by: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``: a group has its smallest id, which is kept."""
    path = run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("part", "block").applyInPandas(lambda pdf: links_in_block(pdf, by), "a bigint, b bigint"))

    sketches = stored(sketch_documents(docs, by), "sketches")
    sets = ["n_shingles", "sum1", "sum2"]
    classes = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets).agg(F.min("doc_id").alias("first_id")), "classes")
    single = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])

    # bands that documents share; the same documents often share several, of which one is enough
    in_band = stored(single.select("doc_id", F.explode("bands").alias("band")), "bands")
    bands = (in_band.groupBy("band").agg(F.count("*").alias("size"), F.min("doc_id").alias("leader"), F.sum(F.xxhash64("doc_id") / 2.0**20).alias("who"))
             .where("size > 1").groupBy("size", "leader", "who").agg(F.min("band").alias("band")))
    members = stored(in_band.join(bands.select("band", "leader", "size"), "band"), "members")

    follow = members.groupBy("doc_id").agg(F.min("leader").alias("part"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    candidates = stored(follow.select("doc_id").join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id").join(texts, "doc_id"), "candidates")

    # first, each document with the smallest one it shares a band with: that one goes to every block of its followers
    follow = follow.where("doc_id != part")
    sizes = follow.groupBy("part").agg(F.ceil(F.count("*") / by.block).cast("int").alias("blocks"))
    followers = follow.join(sizes, "part").select("doc_id", "part", F.expr("pmod(xxhash64(doc_id), blocks)").cast("int").alias("block"))
    leaders = sizes.select(F.col("part").alias("doc_id"), "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    first = stored(compared(followers.unionByName(leaders).join(candidates, "doc_id").withColumn("root", F.col("doc_id"))), "first-links")
    roots = components(spark, first)

    # then the bands whose documents aren't all in one group yet, every block with every other
    placed = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    placed = stored(placed.select("band", "doc_id", "root", "size"), "placed")
    open_bands = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
    blocks = F.ceil(F.col("size") / by.block).cast("int")
    rows = placed.join(open_bands, "band").withColumn("blocks", blocks).withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)").cast("int"))
    rows = rows.select("doc_id", "root", F.col("band").alias("part"), F.explode(F.expr(
        "transform(sequence(0, blocks - 1), other -> least(own, other) * blocks + greatest(own, other))")).alias("block"))
    second = stored(compared(rows.join(candidates, "doc_id")), "second-links")

    roots = components(spark, first.unionByName(second))
    groups = classes.join(roots, F.col("first_id") == F.col("node"), "left").select(*sets, F.coalesce("root", "first_id").alias("root"))
    out = sketches.join(groups, sets, "left").withColumn("component_id", F.coalesce("root", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, by: Similarity = Similarity(), largest: bool = False, remainder: str | None = None) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates, or the ``largest``. Rows that repeat an id stay together.

    ``remainder`` names a column with the part of a text that no other document has: where it isn't null, a document
    that would be dropped stays with that part as its text. The column itself isn't returned.
    """
    groups = near_duplicates(spark, docs, by)
    if largest:
        dropped = groups.select("doc_id").subtract(groups.groupBy("component_id").agg(F.max("doc_id").alias("doc_id")).select("doc_id"))
    else:
        dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    dropped = dropped.withColumnRenamed("doc_id", "dropped_id")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if remainder is None:
        return rows.join(dropped, F.col("row_id") == F.col("dropped_id"), "left_anti").select("row.*")
    part, whole = F.col(f"row.`{remainder}`"), F.col("dropped_id").isNull()
    text = F.when(whole, F.col("row.text")).otherwise(part)
    return rows.join(dropped, F.col("row_id") == F.col("dropped_id"), "left").where(whole | part.isNotNull()).select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != remainder])
