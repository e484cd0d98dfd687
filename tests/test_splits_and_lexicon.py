"""Splits, folds, class lexicon and scores on the worked five-row example, and exact quantiles."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tesoro.operators import lexicon as L
from tesoro.operators import stats as S
from tesoro.operators.splits import bucketed_rank, holdout_split, seeded_hash, stratified_folds
from tesoro.operators.stemmer import porter_stem


def test_seeded_hash_matches_md5(spark):
    key = 20000000000123
    expected = int(hashlib.md5(f"12345:{key}".encode()).hexdigest()[:8], 16)
    assert spark.range(1).select(seeded_hash(F.lit(key), 12345).alias("h")).first()["h"] == expected


def test_exact_holdout_takes_ceil_fifth(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    out = holdout_split(df, "k", exact=True)
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 1000)
    rows = out.select("k", "h", "split").collect()
    ranked = sorted(rows, key=lambda r: (r.h, r.k))
    assert {r.k for r in ranked[:200]} == {r.k for r in rows if r.split == "test"}


def test_bucketed_rank_equals_sorted_position(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("c"), F.col("id").alias("k")).withColumn(
        "h", seeded_hash("k", 5))
    got = bucketed_rank(df, ["c"], "h", "k", bits=6).collect()
    for c in range(3):
        rows = sorted((r for r in got if r.c == c), key=lambda r: (r.h, r.k))
        assert [r["rank"] for r in rows] == list(range(len(rows)))


def test_folds_worked_example(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([0, 0, 0, 0, 1, 1, 1, 2, 2, 2])], "k long, target int")
    df = df.withColumn("h", seeded_hash("k", 1))
    folds = stratified_folds(df, "k", "target", "h", 3).collect()
    counts = {(r.fold, r.target): 0 for r in folds}
    for r in folds:
        counts[(r.fold, r.target)] += 1
    table = [[counts.get((f, t), 0) for t in range(3)] for f in range(3)]
    assert table == [[2, 1, 1], [1, 1, 1], [1, 1, 1]]


ROWS = [(1, "sueldos", "SUELDO ENERO SUELDO"), (2, "obras", "OBRA RUTA ENERO"), (3, "sueldos", "SUELDO MARZO"),
        (4, "obras", "OBRA PUENTE"), (5, "viaticos", "")]


def test_class_scores_worked_example(spark):
    df = spark.createDataFrame(ROWS, "k long, c string, s string").withColumn(
        "tokens", F.regexp_extract_all(F.lower("s"), F.lit("[a-z0-9]+"), 0))
    lex = L.class_lexicon(df, "k", "c", "tokens")
    scores = L.class_scores(df, L.term_counts(df, "k", "tokens"), lex, "k", "c", ["obras", "sueldos", "viaticos"])
    got = {(r.k, r.c): r.score for r in scores.collect()}
    assert [got[(1, c)] for c in ("sueldos", "obras", "viaticos")] == [7, 1, 0]
    assert [got[(2, c)] for c in ("sueldos", "obras", "viaticos")] == [1, 4, 0]
    assert [got[(5, c)] for c in ("sueldos", "obras", "viaticos")] == [0, 0, 0]
    codes = {r.c: r.target for r in L.encode_labels(df, "k", "c").collect()}
    assert codes == {"sueldos": 0, "obras": 1, "viaticos": 2}


def test_exact_quantile_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(S, "SELECT_FINISH", 50)
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(size=2000), np.full(300, 1.5)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    for p in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert S.exact_quantile(df, "x", p) == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


@pytest.mark.parametrize("word, stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("feed", "feed"), ("agreed", "agre"),
    ("plastered", "plaster"), ("motoring", "motor"), ("hopping", "hop"), ("filing", "file"), ("happy", "happi"),
    ("relational", "relat"), ("conditional", "condit"), ("triplicate", "triplic"), ("hopeful", "hope"),
    ("adjustment", "adjust"), ("adoption", "adopt"), ("controll", "control"), ("generalizations", "gener"),
    ("oscillators", "oscil"), ("is", "is"),
])
def test_porter_examples(word, stem):
    assert porter_stem(word) == stem


def test_argmax_scores_ties_to_smallest_label(spark):
    rows = [(1, "b", 5), (1, "a", 5), (1, "c", 4), (2, "z", 1), (3, "m", -2), (3, "k", -3), (4, "x", 0), (4, "w", 0)]
    got = {r["k"]: (r["label"], r["score"]) for r in L.argmax_scores(
        spark.createDataFrame(rows, "k int, label string, score bigint"), "k", "label").collect()}
    expected = {}
    for k, label, score in rows:
        if k not in expected or (-score, label) < (-expected[k][1], expected[k][0]):
            expected[k] = (label, score)
    assert got == expected
