"""Studies and tables that go on after a stop."""

from __future__ import annotations

import os

import pytest
from tesoro.streaming import jobs as streaming_jobs


def rows_of(trials):
    return sorted((r.trial, r.params, r.value, r.is_best) for r in trials.collect())


def test_classifying_stream_restarts_after_a_stop_in_its_first_write(spark, small_dir, tmp_path):
    os.makedirs(tmp_path / "lexicons" / "lexicon-0000")
    first = sorted(map(tuple, streaming_jobs.stream_classify_orders(spark, small_dir, str(tmp_path)).collect()))
    assert first and first == sorted(map(tuple, streaming_jobs.stream_classify_orders(spark, small_dir, str(tmp_path)).collect()))
