"""Packing documents into training sequences of a fixed number of words, best fit first.

Documents are placed from the longest to the shortest, each in the open sequence with the least room that still holds
it. A sequence takes at most one document of a source and one of a cluster of duplicates: each carries a bitmap of both,
and the search goes on through the sequences in order of their room until one is compatible. Documents longer than a
sequence are cut between words; only their last part shares one.

Where one source has a large part of all documents, that rule would leave most sequences half empty. With
``share_sources``, a source has several bits instead: as many as its share of the group would give a sequence filled with
documents of that size, one at least. Copies are kept apart in any case; drop them first where there are very many.

Documents are dealt by a hash of their id into groups of about ``group_chars`` characters, and packed group by group.
Null and blank texts take no room but keep a place. Null sources, and null clusters, don't conflict.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.llm.common import SPACE_CHARS, ascii_lower, whole_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TASK_CHARS = 128_000_000
PACKED = "sequence string, slot int, doc_id bigint, part int, n_words int, text string"


def parts_of(text: str, capacity: int) -> list[tuple[int, str]]:
    """``text`` cut before every ``capacity``-th word, each part with its number of words; joined, they are the text."""
    starts = [m.start() for m in WORD.finditer(text)]
    cuts = [0, *starts[capacity::capacity], len(text)]
    return [(min(capacity, len(starts) - i * capacity), text[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def best_fit(sizes: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """The sequence of each item, items given from the largest to the smallest; ``conflicts`` are bitmaps that may not meet in one."""
    room: list[tuple[int, int]] = []  # (words left, sequence), in order
    taken: list[int] = []
    placed = []
    for size, bits in zip(sizes, conflicts):
        at = bisect_left(room, (size, -1))
        while at < len(room) and taken[room[at][1]] & bits:
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(taken)
            taken.append(0)
        taken[sequence] |= bits
        placed.append(sequence)
        insort(room, (left - size, sequence))
    return placed


def source_slots(share: float, n_words: int, capacity: int) -> int:
    """How many documents of ``n_words`` words a source with this share of all documents may have in one sequence."""
    return max(1, ceil(share * capacity / max(1, n_words)))


def conflict_bits(items: list[tuple], share: dict[int, float], copied: set[int], capacity: int) -> list[int]:
    """The bitmap of each item; its last two fields are source and cluster. Sources without a ``share`` have one bit."""
    bit: dict[tuple[str, int, int], int] = {}
    seen: Counter[int] = Counter()
    out = []
    for item in items:
        source, cluster, keys = *item[-2:], []
        if source >= 0:
            keys.append(("source", source, seen[source] % source_slots(share.get(source, 0.0), -item[0], capacity)))
            seen[source] += 1
        if cluster in copied:
            keys.append(("cluster", cluster, 0))
        out.append(sum(1 << bit.setdefault(key, len(bit)) for key in keys))
    return out


def pack_group(docs: pd.DataFrame, capacity: int, share_sources: bool) -> pd.DataFrame:
    """One row for each document part of a group, with its sequence and its place there."""
    source, cluster = pd.Series(pd.factorize(docs["source"])[0]), docs["cluster"]
    share = (source.value_counts() / len(docs)).to_dict() if share_sources else {}
    copied = set(cluster[cluster.duplicated() & (cluster != 0)])
    ids = [None if i is None else int(i) for i in docs["doc_id"]]
    items = [(-n, doc_id, part, text, s, c) for doc_id, whole, s, c in zip(ids, docs["text"], source.tolist(), cluster.tolist())
             for part, (n, text) in enumerate(parts_of(whole, capacity))]
    items.sort(key=lambda x: (x[0], x[1] is None, x[1] or 0, x[2], x[3]))
    placed = best_fit([-x[0] for x in items], conflict_bits(items, share, copied, capacity), capacity)
    out = pd.DataFrame({"sequence": placed, "doc_id": pd.array([x[1] for x in items], "Int64"),
                        "part": [x[2] for x in items], "n_words": [-x[0] for x in items], "text": [x[3] for x in items]})
    out["slot"] = out.groupby("sequence").cumcount()
    out["sequence"] = str(docs["batch"].iloc[0]) + "-" + out["sequence"].astype(str)
    return out[["sequence", "slot", "doc_id", "part", "n_words", "text"]]


def pack_documents(docs: DataFrame, capacity: int = 2048, group_chars: int = 4_000_000, share_sources: bool = False) -> DataFrame:
    """``docs`` (``doc_id, text, source``) as parts of sequences: ``sequence, slot, doc_id, part, n_words, text``.

    Documents whose texts are equal but for the case of A-Z are a cluster of duplicates.
    """
    text = whole_text()
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = total // group_chars + 1
    rows = docs.select(F.expr(f"pmod(xxhash64(doc_id), {groups})").alias("batch"), F.col("doc_id").cast("string"), text.alias("text"), "source",
                       F.when(F.btrim(text, F.lit(SPACE_CHARS)) == "", 0).otherwise(F.xxhash64(ascii_lower(text))).alias("cluster"))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_CHARS + 1)  # so that a task's share doesn't grow with the corpus
    return rows.repartition(tasks, "batch").groupBy("batch").applyInPandas(lambda pdf: pack_group(pdf, capacity, share_sources), PACKED)
