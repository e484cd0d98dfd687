"""Sums over the tokens of a row, whether the table fits in every task or not, and naive Bayes fitted without each fold."""

import pytest
from pyspark.sql import functions as F

from tesoro.operators import bayes
from tesoro.operators import lexicon as L

ROWS = [(1, "a", 0, ["x", "x", "y"]), (2, "b", 1, ["x", "z"]), (3, "a", 1, ["w"]), (4, "b", 0, []), (5, "a", 2, ["x", "y", "q"]), (6, "b", 2, ["z", "z"])]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, label string, fold int, tokens array<string>")


@pytest.mark.parametrize("cells", [1_000, 6, 3])
def test_rare_tokens_count_like_frequent_ones(rows, cells):
    table = L.token_table(L.class_lexicon(rows, "id", "label", "tokens"), "label", ["a", "b"])
    got = {r["id"]: (r["known"], r["v0"], r["v1"]) for r in L.token_sums(L.occurrences(rows, ["id"], "tokens"), table, ["id"], cells=cells).collect()}
    n = {c: [t for _, label, _, tokens in ROWS if label == c for t in tokens] for c in "ab"}
    assert table.count() == 5  # one row per token, however many labels have it
    assert got == {i: (len(tokens), *[sum(n[c].count(t) for t in tokens) for c in "ab"]) for i, _, _, tokens in ROWS}


def test_fits_without_a_fold_equal_separate_fits(rows):
    scored = bayes.log_joints(bayes.fit(rows, "id", "label", "tokens", "fold"), rows, ["id", "fold"], "tokens").collect()
    assert len(scored) == len(ROWS)
    for f in range(3):
        alone = bayes.fit(rows.where(F.col("fold") != f), "id", "label", "tokens")
        expected = {r["id"]: r["log_joints"] for r in bayes.log_joints(alone, rows.where(F.col("fold") == f), ["id"], "tokens").collect()}
        assert {r["id"]: r["log_joints"] for r in scored if r["fold"] == f} == {i: pytest.approx(x) for i, x in expected.items()}


def test_a_class_found_in_one_fold_only_is_not_suggested_there(spark):
    rows = spark.createDataFrame([(1, "a", 0, ["x"]), (2, "b", 1, ["x"]), (3, "b", 0, ["y"])], "id long, label string, fold int, tokens array<string>")
    model = bayes.fit(rows, "id", "label", "tokens", "fold")
    got = {r["id"]: r for r in bayes.log_joints(model, rows, ["id", "fold"], "tokens").withColumn("best", bayes.likeliest(model)).collect()}
    assert got[1]["log_joints"][0] is None and got[1]["best"] == "b"
