"""Word rules and drift against counts in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tesoro.operators.drift import value_drift
from tesoro.operators.rules import find_rules


def plain_rules(rows, min_share, min_confidence, max_words):
    held, of_label = Counter(), Counter()
    for _, label, words in rows:
        for size in range(1, max_words + 1):
            for found in combinations(sorted(words), size):
                held[found] += 1
                of_label[found, label] += 1
    good = {(s, c): n for (s, c), n in of_label.items() if held[s] / len(rows) >= min_share and n / held[s] >= min_confidence}
    return {(s, c, held[s], n) for (s, c), n in good.items() if not any((p, c) in good for k in range(1, len(s)) for p in combinations(s, k))}


@pytest.mark.parametrize("min_share,min_confidence,max_words", [(0.01, 0.9, 3), (0.05, 0.6, 3), (0.02, 0.4, 4), (0.0, 1.0, 2), (0.3, 0.1, 1)])
def test_rules_equal_plain_counts(spark, tmp_path, min_share, min_confidence, max_words):
    pick = random.Random(7)
    rows = []
    for i in range(300):
        words = pick.sample(["a", "b", "c", "ñ", "Z", "f", "g", "h"], pick.choice([0, 1, 3, 4, 5]))
        label = "x" if {"a", "b"} <= set(words) else "y" if {"c", "f", "g"} <= set(words) else pick.choice("xyz")
        rows.append((i, label, words))
    table = spark.createDataFrame(rows, "id bigint, label string, words array<string>")
    found = find_rules(spark, table, "id", "label", "words", str(tmp_path / "rules"), min_share, min_confidence, max_words).collect()
    assert {(tuple(r.words), r.label, r.n_rows, r.n_label) for r in found} == plain_rules(rows, min_share, min_confidence, max_words)
    assert len(found) == len({(tuple(r.words), r.label) for r in found})


def test_no_rows_give_no_rules(spark, tmp_path):
    table = spark.createDataFrame([], "id bigint, label string, words array<string>")
    assert find_rules(spark, table, "id", "label", "words", str(tmp_path / "rules")).count() == 0


def test_drift_equals_plain_shares(spark):
    pick = random.Random(3)
    new = [(pick.choice("pq"), pick.choice("fg"), pick.choice([None, "", "   ", "a", "b", "new"])) for _ in range(200)] + [("q", "none", "a")]
    old = [(pick.choice("fg"), pick.choice([None, "   ", "a", "b", "b", "c"])) for _ in range(300)]
    found = value_drift(spark.createDataFrame(new, "file string, feature string, value string"),
                        spark.createDataFrame(old, "feature string, value string"), "file").collect()
    assert len(found) == len({r[:2] for r in new})
    for r in found:
        mine, usual = Counter(v for g, f, v in new if (g, f) == (r.file, r.feature)), Counter(v for f, v in old if f == r.feature)
        n, m = sum(mine.values()), sum(usual.values())
        distance = sum(abs(mine[v] / n - usual[v] / m) for v in mine | usual) / 2 if m else 1
        assert r.n_values == n and r.distance == pytest.approx(distance) and r.unseen == pytest.approx(sum(c for v, c in mine.items() if v not in usual) / n)
