"""Delimited files, slices, class shifts, acceptance cutoffs, label checks and searches, on small tables made for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tesoro.operators import encoders as E
from tesoro.plans import metric_jobs, profile_jobs, trial_jobs, validation_jobs
from tesoro.sources import delimited

NOW = dt.datetime(2023, 1, 2)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(str(folder), f"{name}.parquet"))


@pytest.mark.parametrize("sep, encoding", [(";", "UTF-8"), (",", "UTF-16LE"), ("\t", "UTF-8"), (";", "UTF-16"), ("\\", "UTF-8")])
def test_delimited_files_read_back_unchanged(spark, tmp_path, sep, encoding):
    texts = [None, "", " ", "  a\t", 'say "x"', '"', "a;b,c\td", "line\nnext\r\nlast\r", "\\", "\\N", "\\n", "a\\\\n\n\\", "Ñandú °", "#x", "NaN"]
    times = [dt.datetime(2021, 10, 31, 1, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 1), None]
    numbers = [0.1, float("nan"), -0.0, 1e300, 12345678.91, None]
    rows = [(i, t, times[i % 3], numbers[i % 6]) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "id bigint, text string, at timestamp, amount double")
    path = str(tmp_path / "files")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        delimited.write_delimited(df, path, sep, encoding)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        back = delimited.read_delimited(spark, path, df.schema, sep, encoding)
        exact = lambda d: sorted(map(repr, d.select("id", "text", F.unix_micros("at"), F.col("amount").cast("string")).collect()))
        assert exact(back) == exact(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_slices_by_order_id(spark, tmp_path):
    save(spark, tmp_path, "payment_orders", [(i, NOW, f"d{i}") for i in (5, 3, 9, 1, 7)] + [(3, NOW - dt.timedelta(1), "old")],
         "order_id bigint, exported_at timestamp, descripcion string")
    got = {(r.slice, r.position, r.order_id, r.descripcion) for r in profile_jobs.slice_rows(spark, str(tmp_path), 2, 3).collect()}
    assert got == {("first", 0, 1, "d1"), ("first", 1, 3, "d3"), ("last", 3, 7, "d7"), ("last", 4, 9, "d9"), ("nth", 3, 7, "d7")}
    many = profile_jobs.slice_rows(spark, str(tmp_path), 10, 99).groupBy("slice").count().collect()
    assert {tuple(r) for r in many} == {("first", 5), ("last", 5)}


def test_cutoff_is_the_least_confidence_with_enough_right(spark, tmp_path):
    valid = [(0.9, 0), (0.8, 0), (0.8, 1), (0.7, 0), (0.7, 0), (0.6, 1)]  # right shares from the top: 1, 2/3, 4/5, 4/6
    test = [(0.95, 0), (0.7, 1), (0.65, 0)]
    rows = [("t", "m", "s", split, actual, [p, 1 - p]) for split, part in (("valid", valid), ("test", test)) for p, actual in part]
    rows += [("t", "m", "s", "test", 0, None), ("t", "m", "s", "test", 0, [float("nan")]), ("t", "other", "s", "test", 0, [1.0, 0.0])]
    save(spark, tmp_path, "model_scores", rows, "task string, model string, scenario string, split string, actual int, proba array<double>")
    got = {r.model: tuple(r)[3:] for r in metric_jobs.auto_accept_cutoff(spark, str(tmp_path), 0.75).collect()}
    assert got == {"m": (0.7, 3, 2, 2 / 3, 0.5), "other": (None, 1, 0, 0.0, None)}


def test_a_planted_wrong_label_is_suspected(spark, tmp_path):
    words = {"obras": "CEMENTO LADRILLO", "salud": "VACUNA HOSPITAL"}
    rows = [(i, NOW, words[c], c) for i, c in enumerate(["obras", "salud"] * 30)] + [(100, NOW, words["obras"], "salud")]
    save(spark, tmp_path, "payment_orders", rows, "order_id bigint, exported_at timestamp, descripcion string, class string")
    save(spark, tmp_path, "stopword_list", [("es", "de")], "lang string, word string")
    save(spark, tmp_path, "lemma_forms", [("OBRAS", "OBRA")], "form string, lemma string")
    got = validation_jobs.suspect_labels(spark, str(tmp_path)).collect()
    assert [(r.order_id, r["class"], r.suggested_class) for r in got] == [(100, "salud", "obras")] and got[0].margin > 0


def test_planned_trials_are_appended(spark, tmp_path):
    save(spark, tmp_path, "trials", [("s", 0, "COMPLETE"), ("s", 1, "RUNNING"), ("s", 1, "RUNNING")], "study string, trial int, state string")
    queue = str(tmp_path / "queue")
    want = {("s", 1, "running"), ("s", 2, "missing")}
    for times in (1, 2):
        assert {tuple(r) for r in trial_jobs.resume_trials(spark, str(tmp_path), 3, queue).collect()} == want
        assert spark.read.parquet(queue).count() == 2 * times


def test_indicator_names_never_clash():
    names = [name.lower() for _, _, name in E.dummy_slots({"c": ["A B", "A-B", "ALTA", "Alta"], "c_A": ["B"]})]
    assert len(set(names)) == 5
