"""The filter audit against a plain count of every document in every order; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from tesoro.llm import filter_audit


def plain_audit(rows, marks):
    """Every order applied to every document, one after the other."""
    fails = {}
    for i, source, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {letter for letter, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i and (t or "") == text for j, _, t in rows)}.items() if failed}
    out, shares = {}, {}
    for order in permutations("ABCDE"):
        for i, source, _ in rows:
            gone = False
            for step, f in enumerate(order, start=1):
                row = out.setdefault((source or "", "".join(order), step), [0] * 6)
                failed = f in fails[i]
                row[0] += not gone and not failed
                row[1] += not gone and failed
                row[2] += gone and failed
                row[3] += fails[i] == {f}
                row[4] += not gone and failed and marks.get(i, (0, 0))[0] == 1
                row[5] += not gone and failed and marks.get(i, (0, 0))[1] == 1
                shares[source or "", f] = shares.get((source or "", f), 0) + (not gone and failed)
                gone = gone or failed
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_a_plain_count(spark):
    rng = random.Random(1)
    rows = [(0, None, None), (1, "", ""), (2, "x", None), (3, "x", "|"), (4, "x", "ÉÀ é b\x0bc")]
    for i in range(10, 90):
        words = [rng.choice(["uno", "dos", "Tres", "ñandú", "日本", "A&B"][: rng.randint(1, 6)]) + str(rng.randrange(rng.choice([2, 900]))) for _ in range(rng.choice([0, 50, 199, 200, 400]))]
        rows.append((i, rng.choice(["x", "y"]), rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(i, rng.choice(["x", "y", "z"]), rng.choice(rows)[2]) for i in range(100, 140)]
    marks = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i, *_ in rows if i % 3}
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, source string, text string, mask int").repartition(5)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in filter_audit.audit_filters(spark, docs, labels).collect()}
    assert got == plain_audit(rows, marks)
    assert filter_audit.audit_filters(spark, docs.limit(0), labels).count() == 0


def test_repeated_ids_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "x", "same"), (1, "x", "same"), (None, "x", "same"), (2, "x", "same")], "doc_id bigint, source string, text string")
    labels = spark.createDataFrame([(1, None, 1), (1, 1, 0)], "doc_id bigint, quality int, toxic int")
    row = filter_audit.audit_filters(spark, docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed) == (2, 2)


def test_hash_table_compares_bytes():
    """With one hash for all words, only their bytes tell them apart."""
    words = ["a", "b", "a", "longer-word-1", "longer-word-2", "longer-word-1", "eight888", "eight888", "eight888x", "a"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    size = np.array([len(w) for w in words])
    start = np.cumsum([0, *(size[:-1] + 1)])
    known = filter_audit.known_before(data, start, size, np.array([0] * 9 + [1]), np.zeros(10, np.uint64))
    assert known.tolist() == [w in words[:i] and i < 9 for i, w in enumerate(words)]
