"""Order-version resolution, export parsing, naive Bayes and held-out model quality.

The small tables here are built by the tests; order ids, descriptions and
amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tesoro.operators import bayes
from tesoro.operators import metrics as M
from tesoro.operators.splits import seeded_hash
from tesoro.plans.common import KEY, LABEL, orders
from tesoro.plans.model_jobs import train_order_classifier
from tesoro.sources.tables import latest_versions

T0 = dt.datetime(2024, 1, 1)


def _versions(spark):
    rows = []
    # a hot order with many versions, the newest in the middle of the list
    for i in range(300):
        rows.append((1, T0 + dt.timedelta(days=i % 150), f"v{i % 150}", 10.0 * (i % 150)))
    rows.append((1, T0 + dt.timedelta(days=400), "newest", None))
    # an order whose newest version appears twice, identical
    rows += [(2, T0, "old", 1.0), (2, T0 + dt.timedelta(days=1), "dup", 2.0),
             (2, T0 + dt.timedelta(days=1), "dup", 2.0)]
    # a single version with null payload
    rows.append((3, T0, None, None))
    return rows, spark.createDataFrame(rows, "order_id bigint, exported_at timestamp, descripcion string, monto double")


def test_latest_versions_matches_brute_force(spark):
    rows, df = _versions(spark)
    best, times = {}, defaultdict(set)
    for r in rows:
        times[r[0]].add(r[1])
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    got = {r["order_id"]: r for r in latest_versions(df, ["descripcion", "monto"], with_counts=True).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        assert (got[k]["exported_at"], got[k]["descripcion"], got[k]["monto"]) == (r[1], r[2], r[3])
        assert got[k]["n_versions"] == len(times[k])
        assert got[k]["is_amended"] == (len(times[k]) > 1)


def test_latest_versions_carries_only_asked_columns(spark):
    _, df = _versions(spark)
    assert latest_versions(df, ["monto"]).columns == ["order_id", "exported_at", "monto"]


def _lines(spark):
    semi = [
        "Nro Orden;Descripcion;Class;Tipo comp.;Tipo Reg.;Clase Reg.;Tipo Cta;TipoPres;Cuenta;Entidad;Cuit;Monto;Fecha",
        "101;PAGO HABERES;sueldos;GE;PAG;;R;B;510303;1196;30189315141;63957,41;20/03/2021",
        "",
        "102;SHORT LINE;sueldos",
        "103;BAD TAX ID;obras;GE;PAG;;R;B;510303;1196;S/D;10,00;01/01/2021",
        "104;BAD AMOUNT;obras;GE;PAG;;R;B;510303;1196;30189315141;#N/A;01/01/2021",
        "105;BAD DATE;obras;GE;PAG;;R;B;510303;1196;30189315141;5,5;31/02/2021",
        "106;NO CLASS;;GE;PAG;;R;B;510303;1196;30189315141;7;02/02/2021",
    ]
    comma = [
        "Nro Orden,Descripcion,Class,Tipo comp.,Tipo Reg.,Clase Reg.,Tipo Cta,TipoPres,Cuenta,Entidad,Cuit,Monto,Fecha",
        '201,"BECA, ALUMNOS ""593""",becas,GA,R,S,A,B,510003,1244,30570556003,23971.95,2023-06-21',
    ]
    rows = [("a.csv", i + 1, line) for i, line in enumerate(semi)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(comma)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_naive_bayes_matches_brute_force(spark):
    train_rows = [
        (1, "a", ["pago", "haberes", "pago"]),
        (2, "a", ["haberes", "enero"]),
        (3, "b", ["obra", "pavimento", "pago"]),
        (4, "b", []),
        (5, "c", ["beca"]),
        (6, None, ["pago", "beca"]),
    ]
    score_rows = [(10, ["pago", "obra", "desconocida"]), (11, []), (12, ["beca", "beca", "haberes"])]
    train = spark.createDataFrame(train_rows, "id bigint, label string, tokens array<string>")
    rows = spark.createDataFrame(score_rows, "id bigint, tokens array<string>")
    model = bayes.fit(train.where(F.col("label").isNotNull()), "id", "label", "tokens")
    got = {(r["id"], r["label"]): r["log_joint"] for r in bayes.log_joint(model, rows, "id", "label", "tokens").collect()}

    labelled = [r for r in train_rows if r[1] is not None]
    n = len(labelled)
    n_c = Counter(r[1] for r in labelled)
    t_c = Counter()
    counts = defaultdict(Counter)
    for _, c, toks in labelled:
        t_c[c] += len(toks)
        counts[c].update(toks)
    vocab = {w for c in counts for w in counts[c]}
    expected = {}
    for key, toks in score_rows:
        known = [w for w in toks if w in vocab]
        for c in n_c:
            expected[(key, c)] = (math.log(n_c[c] / n) + sum(math.log(counts[c][w] + 1) for w in known)
                                  - len(known) * math.log(t_c[c] + len(vocab)))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)

    post = bayes.posteriors(bayes.log_joint(model, rows, "id", "label", "tokens"), "id")
    sums = post.groupBy("id").agg(F.sum("posterior").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_order_classifier_beats_majority_on_held_out_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pred = train_order_classifier(spark, data_dir)
    truth = orders(spark, data_dir, [LABEL]).where(F.col(LABEL).isNotNull())
    test = truth.where(seeded_hash(KEY, 12345) % 100 < 20)
    assert pred.count() == test.count()
    joined = test.join(pred, KEY, "left").withColumn("_all", F.lit(1))
    assert joined.where(F.col("predicted_class").isNull()).count() == 0
    kappa = M.cohen_kappa(joined, ["_all"], LABEL, "predicted_class").first()["kappa"]
    acc = joined.where(F.col(LABEL) == F.col("predicted_class")).count() / joined.count()
    majority = test.groupBy(LABEL).count().agg(F.max("count")).first()[0] / test.count()
    assert kappa >= 0.5
    assert acc > majority
