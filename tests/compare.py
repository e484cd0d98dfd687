"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("payment_orders", "export_lines", "salary_entries", "model_scores", "trials", "trial_artifacts",
          "lemma_forms", "stopword_list")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normal(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = canonical(got), canonical(expected)
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
