"""Tables with one row per class or frequent word are sent to the rows; these are never shuffled by a value that many of them share."""

import pytest

from tesoro.operators import lexicon as L
from tesoro.plans.lexicon_jobs import standardize_long


def joins(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [k for k in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin") if k in plan]


@pytest.fixture
def rows(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.createDataFrame([(1, "a", 2.0, ["x", "y"]), (2, "b", 3.0, ["x"]), (3, None, 5.0, [])], "id long, label string, value double, terms array<string>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_codes_are_attached_in_place(rows):
    coded = L.attach_codes(rows, L.encode_labels(rows, "id", "label"), "label")
    assert joins(coded) == ["BroadcastHashJoin"]
    assert {r["id"]: r["target"] for r in coded.collect()} == {1: 0, 2: 1, 3: None}


def test_values_are_standardised_in_place(rows):
    scaled = standardize_long(rows.where("label IS NOT NULL"), "label", "value")
    assert joins(scaled) == ["BroadcastHashJoin"]
    assert [r["z"] for r in scaled.collect()] == [0.0, 0.0]
