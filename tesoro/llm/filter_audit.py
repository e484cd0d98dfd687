"""What each of several document filters removes, in every order in which they can be applied.

The figures behind the filters come from one pass over the bytes of the texts, by a transducer given as a table: for
each state (inside or outside a word) and class of byte it says what to put out. Words enter a hash table as spans of
the text; one counts as known only after its bytes have been compared with those of the span already there.

A document is then only the set of filters it fails. How many documents of a part fail which set is all that the 120
orders need, so no document is looked at once for each order.

Null texts count as empty. A null source is the part named by the empty string. A null id counts as larger than all others.
Rows that repeat an id count one by one, and none of them as a copy of the other. Without rows there are no parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.word_arrays import WordArrays, mixed
from tesoro.session import run_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

SPACE, PLAIN, CAPITAL, SYMBOL, INNER = range(5)
OPENS, CLOSES, IS_CAPITAL, IS_SYMBOL, IS_INNER = (1 << i for i in range(5))
#: What to put out for a byte of each class: first line outside, second line inside a word. The state after a byte
#: depends on its class alone, so that a whole text can take its steps side by side.
PUTS_OUT = np.array([
    [0, OPENS, OPENS | IS_CAPITAL, OPENS | IS_SYMBOL, OPENS | IS_INNER],
    [CLOSES, 0, IS_CAPITAL, IS_SYMBOL, IS_INNER],
], np.uint8)
INSIDE_AFTER = np.array([0, 1, 1, 1, 1], np.uint8)


def byte_classes(symbols: bytes = b"#$%&*|") -> np.ndarray:
    """The class of each byte; bytes within a character of several bytes are INNER, its first one is PLAIN."""
    table = np.full(256, PLAIN, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[list(symbols)] = SYMBOL
    table[0x80:0xC0] = INNER
    return table


CLASSES = byte_classes()


def known_before(text: np.ndarray, start: np.ndarray, size: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each word (a span of ``text``), whether its ``owner`` has an equal one already in the hash table."""
    bits = max(4, int(2 * len(start)).bit_length())
    table = np.full(1 << bits, -1, np.int64)
    slot = (mixed(hashes + owner.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    # eight bytes from each place on, without a copy
    eight = np.ndarray(len(text), "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,))
    known = np.zeros(len(start), bool)
    left = np.arange(len(start))
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free[::-1]]] = free[::-1]  # of words that want the same free place, the first gets it
        left = left[table[slot[left]] != left]
        holder = table[slot[left]]
        same = (owner[holder] == owner[left]) & (size[holder] == size[left])
        at, open_pairs = 0, np.flatnonzero(same)
        while len(open_pairs):
            a, b = left[open_pairs], holder[open_pairs]
            unused = np.uint64(8) * np.maximum(0, 8 - (size[a] - at)).astype(np.uint64)
            equal = ((eight[start[a] + at] ^ eight[start[b] + at]) << unused) == 0
            same[open_pairs[~equal]] = False
            at += 8
            open_pairs = open_pairs[equal & (size[a] > at)]
        known[left[same]] = True
        left = left[~same]
        slot[left] = (slot[left] + 1) & ((1 << bits) - 1)
    return known


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text; text i has the bytes ``offsets[i]`` to ``offsets[i + 1]``."""
    text = np.insert(data, offsets, 32)  # a blank before each text and after the last one
    bounds = offsets + np.arange(len(offsets))
    kind = CLASSES[text]
    inside = INSIDE_AFTER[kind]
    out = PUTS_OUT[np.concatenate((inside[:1], inside[:-1])), kind]

    def count(flag: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(out & flag), bounds))

    start, end = np.flatnonzero(out & OPENS), np.flatnonzero(out & CLOSES)
    first = np.searchsorted(start, bounds)
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    known = known_before(text, start, end - start, owner, WordArrays(text, start, end, first).hashes())
    return {"words": words, "distinct_words": words - np.bincount(owner[known], minlength=len(words)), "capitals": count(IS_CAPITAL),
            "points": np.diff(offsets) - count(IS_INNER), "symbols": count(IS_SYMBOL)}


def text_figures(docs: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """``doc_id, part``, the figures of ``measure`` and a digest of the text for every row of ``docs`` (``doc_id, source, text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk)) - 1)
                own = offsets[at:to + 1]
                made = measure(data[own[0]:own[-1]], own - own[0])
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(own, own[1:])]
                rows = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), *(pa.array(v, pa.int64()) for v in made.values()), pa.array(digests, pa.binary())],
                                                 names=["doc_id", "part", *made, "digest"])
                at = to

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, part string, words bigint, distinct_words bigint, capitals bigint, points bigint, symbols bigint, digest binary")


def failed_filters(min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2) -> Column:
    """The filters that a text's own figures fail, as bits: A too short, B repetitive, C many capitals, D with symbols."""
    fails = [F.col("words") < min_words, 100 * F.col("distinct_words") < distinct_percent * F.col("words"),
             100 * F.col("capitals") > capital_percent * F.col("points"), F.col("symbols") > 0]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(rows: DataFrame) -> DataFrame:
    """``part, mask, good, toxic, n``: documents by the set of filters they fail, copies (E) included.

    ``rows`` has ``doc_id, part, mask, digest, good, toxic``. Each row first counts as a copy, then the first row of each
    text is put right; so no row is joined to its copies, of which a text may have very many.
    """
    first = Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())
    kinds = ["part", "mask", "good", "toxic"]
    copies = rows.select(*kinds, F.lit(0).alias("first"))
    originals = rows.select(*kinds, "digest", "doc_id", F.rank().over(first).alias("first")).where("first = 1").select(*kinds, "first")
    counts = copies.unionByName(originals).groupBy(*kinds, "first").count()
    changes = F.when(F.col("first") == 0, F.array(F.struct(F.lit(COPY).alias("bit"), F.lit(1).alias("by")))).otherwise(
        F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("by")), F.struct(F.lit(COPY).alias("bit"), F.lit(-1).alias("by"))))
    return (counts.select(*kinds, "count", F.explode(changes).alias("change"))
            .groupBy("part", F.col("mask").bitwiseOR(F.col("change.bit")).alias("mask"), "good", "toxic").agg(F.sum(F.col("count") * F.col("change.by")).alias("n")))


def audit_orders(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """The audit of every order from ``failure_counts``: one row per part, order and step.

    What a step does depends only on its filter and on the set of those before it, of which there are 80 pairs.
    """
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for number, letter in enumerate(order, start=1):
            own = 1 << FILTERS.index(letter)
            steps.append((own, before, "".join(order), number))
            before |= own
    pairs = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({s[:2] for s in steps})])
    mask, own, before = F.col("mask"), F.col("own"), F.col("before")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def total(condition: Column, name: str, n: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, n).otherwise(0)).cast("bigint").alias(name)

    # of all orders, a document falls to each of the filters it fails equally often
    share = (F.lit(len(steps) // len(FILTERS)) / F.greatest(F.bit_count(mask), F.lit(1))).cast("bigint")
    cells = counts.select("*", F.explode(pairs).alias("pair")).select("part", "mask", "good", "toxic", "n", "pair.own", "pair.before").groupBy("part", "own", "before").agg(
        total(~fails & ~gone, "kept"), total(fails & ~gone, "removed"), total(fails & gone, "redundant"), total(mask == own, "unique_fails"),
        total(fails & ~gone & F.col("good"), "good_lost"), total(fails & ~gone & F.col("toxic"), "toxic_lost"), total(fails, "shapley", F.col("n") * share))
    orders = spark.createDataFrame(steps, "own int, before int, filter_order string, step int")
    return cells.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all orders of the five filters over ``docs`` (``doc_id, source, text``); ``labels`` has ``doc_id, quality, toxic``."""
    path = run_dir(spark, "filter-audit")
    text_figures(docs).select("doc_id", "part", "digest", failed_filters().alias("mask")).write.parquet(path)
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = spark.read.parquet(path).join(marks, "doc_id", "left")
    no = F.lit(False)
    return audit_orders(spark, failure_counts(rows.withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})))
