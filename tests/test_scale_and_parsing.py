"""Dense indexes over several partitions, export parsing of odd lines, and metrics of very large groups."""

from __future__ import annotations

from tesoro.operators import metrics


def export_line(text, amount="4,5"):
    return f"7;{text};A;x;x;DPU;x;x;11;12;20123456789;{amount};05/03/2022"


def test_kappa_of_groups_with_billions_of_rows(spark, monkeypatch):
    counts = spark.createDataFrame([("m", 5 * 10**9, 5 * 10**9, 4 * 10**9), ("m", 5 * 10**9, 5 * 10**9, 4 * 10**9)], "model string, r bigint, c bigint, d bigint")
    monkeypatch.setattr(metrics, "marginals", lambda *_: counts)
    assert abs(metrics.cohen_kappa(counts, ["model"]).first().kappa - 0.6) < 1e-9
