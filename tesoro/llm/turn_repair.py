"""Finding faults in conversations and repairing their structure with the cheapest edits.

A sound conversation may open with a system turn and then alternates between user and assistant, the assistant last.
Each turn is kept, given another role or deleted, and empty turns may be inserted. Blank and repeated turns must go.

The cheapest edits are found by divide and conquer after Hirschberg. There are four states: nothing yet, after a system, a user,
or an assistant turn. The costs of reaching each state from the front and of ending well from each state meet in
the middle of the conversation. Where several crossings are equally cheap, the first half is solved towards all of them,
which picks the one whose edits come first in the alphabet. Each half is then solved alike, so that no table of all turns
and states is held.

Turns are taken in the order of ``turn``, nulls first; equal ones by role and text. Null roles and texts count as one space, and a
role without a known initial must be changed. ``conv_id`` may not be null. A conversation enters its task as one
letter per turn and never with its texts, so that even a very long one is small there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.common import SPACE_CHARS
from tesoro.session import run_dir

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role, by the state before it; None where the role may not follow.
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
#: An inserted or relabelled turn takes the role that fits: its state by the state before it.
FITTING = (USER, USER, ASSISTANT, USER)
#: What it costs to end in each state, by inserting turns, and with which edits.
ENDINGS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
INFINITE = 1 << 60

#: Turns as letters: the role's initial, or ``o`` for others; a capital if truncated; ``x`` if the turn must be deleted.
KINDS = "suaoSUAOx"


def turn_options(kind: str) -> list[list[tuple[int, str, int]]]:
    """For each state before a turn: the cost and letters of each way to deal with it, and the state after it."""
    out = []
    for before in range(4):
        ways = [(DELETE, "D", before)]
        if kind != "x":
            more = TRUNCATED if kind.isupper() else 0
            for inserted, state in (("", before), ("I", FITTING[before])):
                cost = more + INSERT * len(inserted)
                ways.append((cost + RELABEL, inserted + "R", FITTING[state]))
                kept = FOLLOWS.get(kind.lower(), (None,) * 4)[state]
                if kept is not None:
                    ways.append((cost, inserted + "K", kept))
        out.append(ways)
    return out


OPTIONS = {kind: turn_options(kind) for kind in KINDS}


def costs_forward(kinds: str, low: int, high: int, state: int) -> list[int]:
    """The least cost of reaching each state after the turns ``low`` to ``high``, from ``state``."""
    costs = [INFINITE] * 4
    costs[state] = 0
    for i in range(low, high):
        after = [INFINITE] * 4
        for before, ways in enumerate(OPTIONS[kinds[i]]):
            for cost, _, to in ways:
                after[to] = min(after[to], costs[before] + cost)
        costs = after
    return costs


def costs_backward(kinds: str, low: int, high: int, costs: Sequence[int]) -> list[int]:
    """The least cost from each state before the turns ``low`` to ``high``, if ``costs`` are those after them."""
    for i in range(high - 1, low - 1, -1):
        costs = [min(cost + costs[to] for cost, _, to in ways) for ways in OPTIONS[kinds[i]]]
    return list(costs)


def solve(kinds: str, low: int, high: int, state: int, rest: Sequence[int], out: list[str]) -> int:
    """Append the edits of the turns ``low`` to ``high`` to ``out`` and return the state they end in; ``rest`` is the cost from there on."""
    if high - low == 1:
        # no choice of letters starts with another one, so the least for this turn is also the least for all
        _, letters, state = min((cost + rest[to], letters, to) for cost, letters, to in OPTIONS[kinds[low]][state])
        out.append(letters)
        return state
    middle = (low + high) // 2
    front, back = costs_forward(kinds, low, middle, state), costs_backward(kinds, middle, high, rest)
    least = min(a + b for a, b in zip(front, back))
    crossings = [b if a + b == least else INFINITE for a, b in zip(front, back)]
    crossing = solve(kinds, low, middle, state, crossings, out)
    return solve(kinds, middle, high, crossing, rest, out)


@lru_cache(maxsize=1 << 14)
def short_edits(kinds: str) -> tuple[int, tuple[str, ...]]:
    return cheapest_edits(kinds)


def cheapest_edits(kinds: str) -> tuple[int, tuple[str, ...]]:
    """The least cost, and the edits for each turn of ``kinds`` and after the last one: K keep, R relabel, D delete, I insert."""
    endings = [cost for cost, _ in ENDINGS]
    out: list[str] = []
    state = solve(kinds, 0, len(kinds), START, endings, out) if kinds else START
    return costs_backward(kinds, 0, len(kinds), endings)[START], (*out, ENDINGS[state][1])


def judged_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place, fault, kind`` of every turn; ``fault`` is the first that applies, or null."""
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce(F.col("role").cast("string"), space).alias("role"), F.coalesce(F.col("text").cast("string"), space).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    trimmed = F.btrim("text", F.lit(SPACE_CHARS))
    fault = F.when(trimmed == "", "blank").when(repeat, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return rows.withColumn("place", place).withColumn("fault", fault).withColumn("kind", kind)


def edit_conversations(judged: DataFrame) -> DataFrame:
    """``conv_id``, the numbers of faults and turns missing, ``cost``, and ``edits``: the letters for each turn, and after the last one."""
    def count(fault: str) -> F.Column:
        return F.count_if(F.col("fault") == fault).alias(fault)

    kinds = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "kind"))), lambda x: x["kind"]), "").alias("kinds")
    initials = F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("place"))
    pair = F.concat(initials, F.left("role", F.lit(1)))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    counted = judged.withColumn("illegal", initials.isNotNull() & ~pair.isin("su", "ua", "au"))
    # distinct turns are counted apart, so that the letters aren't gathered once more for them
    spans = judged.groupBy("conv_id").agg(gaps)
    letters = counted.groupBy("conv_id").agg(count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"), kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [short_edits(k) if len(k) < 64 else cheapest_edits(k) for k in batch.column("kinds").to_pylist()]
            columns = [c for c in batch.schema.names if c != "kinds"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array([m[0] for m in made], pa.int64()),
                                              pa.array([m[1] for m in made], pa.list_(pa.string()))], names=[*columns, "cost", "edits"])

    kind = dict(judged.dtypes)["conv_id"]
    edited = letters.mapInArrow(run, f"conv_id {kind}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits array<string>")
    return edited.join(spans, "conv_id")


def repaired_turns(judged: DataFrame, edited: DataFrame) -> DataFrame:
    """``conv_id, place, part, role, text`` of every turn of the repaired conversations; ``place`` and ``part`` give their order."""
    steps = edited.select("conv_id", F.posexplode("edits").alias("place", "letters")).select("conv_id", (F.col("place") + 1).alias("place"), "letters").where("letters != 'D' AND letters != ''")
    parts = steps.join(judged.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("letters", "")).alias("part", "letter"))
    # after the opening, roles alternate, so a turn's own number gives its role
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("place", "part"))
    opening = F.max(F.when((F.col("number") == 1) & (F.col("letter") == "K") & F.startswith("role", F.lit("s")), 1).otherwise(0)).over(
        Window.partitionBy("conv_id").orderBy("place", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = F.when((F.col("number") - F.col("opening")) % 2 == 1, "user").otherwise("assistant")
    return parts.withColumn("number", number).withColumn("opening", opening).select(
        "conv_id", "place", "part", F.when(F.col("letter") == "K", F.col("role")).otherwise(fitting).alias("role"), F.when(F.col("letter") == "I", "").otherwise(F.col("text")).alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of all ``role:text`` of a conversation, one per line.

    The turns stream through their task in order, so that no conversation is held there as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return ordered.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string")


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each conversation of ``turns`` (``conv_id, turn, role, text``) its faults and edits, and the turns of all repaired ones."""
    path = run_dir(spark, "turn-repair")
    judged_turns(turns).write.parquet(f"{path}/turns")
    judged = spark.read.parquet(f"{path}/turns")
    edit_conversations(judged).write.parquet(f"{path}/edits")
    edited = spark.read.parquet(f"{path}/edits")
    return edited, repaired_turns(judged, edited)


def repair_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults, gaps, cost and letters of the edits, and a digest of the repaired text."""
    edited, repaired = repair_conversations(spark, turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = edited.select("conv_id", *counts, F.array_join("edits", "").alias("audit")).join(text_digests(repaired), "conv_id", "left")
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
