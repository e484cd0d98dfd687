"""Worked examples of the metrics: confusion, kappa, quadratic kappa, report, ROC and argmax."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tesoro.operators import metrics as M

TRUTH = [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
PRED = [0, 0, 0, 1, 1, 1, 2, 2, 2, 0]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([("m", a, p) for a, p in zip(TRUTH, PRED)], "g string, actual int, pred int")


def test_confusion_rows(scored):
    cm = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(scored, ["g"]).collect()}
    assert [[cm[(i, j)] for j in range(3)] for i in range(3)] == [[3, 1, 0], [0, 2, 1], [1, 0, 2]]


def test_kappas(scored):
    assert M.cohen_kappa(scored, ["g"]).first()["kappa"] == pytest.approx(0.545455, abs=1e-6)
    assert M.quadratic_kappa(scored, ["g"]).first()["kappa"] == pytest.approx(0.565217, abs=1e-6)
    assert M.accuracy(scored, ["g"]).first()["accuracy"] == pytest.approx(0.7)


def test_quadratic_kappa_uses_positions(spark):
    renamed = spark.createDataFrame([("m", 9 if a == 2 else a, 9 if p == 2 else p) for a, p in zip(TRUTH, PRED)],
                                    "g string, actual int, pred int")
    assert M.quadratic_kappa(renamed, ["g"]).first()["kappa"] == pytest.approx(0.565217, abs=1e-6)


def test_kappa_null_when_one_label(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 1)], "g string, actual int, pred int")
    assert M.cohen_kappa(df, ["g"]).first()["kappa"] is None


def test_macro_f1(scored):
    rows = {r.row_label: r for r in M.classification_report(scored, ["g"]).collect()}
    assert rows["macro avg"].f1 == pytest.approx(0.694444, abs=1e-6)
    assert rows["accuracy"].precision == pytest.approx(0.7)


def test_roc_points_and_area(spark):
    df = spark.createDataFrame([("m", s, a == 1) for a, s in zip([1, 0, 1, 0, 1, 0], [0.9, 0.8, 0.8, 0.4, 0.3, 0.1])],
                               "g string, score double, positive boolean")
    pts = [(r.fpr, r.tpr) for r in M.roc_points(df, ["g"]).orderBy("point").collect()]
    expected = [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (2 / 3, 2 / 3), (2 / 3, 1), (1, 1)]
    assert pts == [pytest.approx(p) for p in expected]
    assert M.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(0.722222, abs=1e-6)


def test_roc_buckets_do_not_change_the_result(spark):
    import random
    rng = random.Random(3)
    rows = [("m", round(rng.random(), 3), rng.random() < 0.4) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, score double, positive boolean")
    a = M.roc_auc(df, ["g"], buckets=1).first()["auc"]
    b = M.roc_auc(df, ["g"], buckets=64).first()["auc"]
    pos = [s for _, s, p in rows if p]
    neg = [s for _, s, p in rows if not p]
    brute = sum((x > y) + 0.5 * (x == y) for x in pos for y in neg) / (len(pos) * len(neg))
    assert a == pytest.approx(brute) and b == pytest.approx(brute)


def test_argmax_ties_and_nan(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.5],), ([float("nan"), 0.1, 0.3],), ([],)], "p array<double>")
    got = [r.pos for r in df.select(M.argmax_position(F.col("p"))["pos"].alias("pos")).collect()]
    assert got == [1, 2, None]
