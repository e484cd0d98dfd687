"""Language identification on held-out texts in four languages made up for the test, two of which resemble each other."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tesoro.llm import language_id

SYLLABLES = {"xa": "sch ung ei ver en ber", "xb": "sch ing ea wer en the", "yc": "ción os que ado ar ez", "zz": "あ い う え お か"}
FAMILIES = {"x": "xa xb", "y": "yc"}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words)).capitalize()


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, rng.choice([4, 30, 300])), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    odd = [(1000, None, "xa"), (1001, "", "xb"), (1002, "12 -- 34", None), (1003, text(rng, "yc", 20), None)]
    docs = spark.createDataFrame([(*r, True) for r in rows + odd], "doc_id bigint, text string, lang string, letters boolean")
    by = language_id.Settings(per_language=60)
    found = {r.doc_id: r for r in language_id.identify_languages(spark, docs, F.col("doc_id") % 3 != 1, FAMILIES, by).collect()}
    held = [(lang, found[i].lang_pred) for i, _, lang in rows if i % 3 == 1]
    assert np.mean([a == b for a, b in held]) > 0.97
    assert [found[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "yc"]
    assert all(0 <= r.score <= 1 for r in found.values())
    # without anything to learn from, nothing is claimed
    assert {r.lang_pred for r in language_id.identify_languages(spark, docs, F.lit(False), FAMILIES, by).collect()} == {"und"}
    assert language_id.identify_languages(spark, docs.limit(0), F.lit(True)).count() == 0


def test_profiles_do_not_depend_on_neighbours():
    texts = ["ein wort", "", "Ñandú", "x"]
    together = language_id.profiles(texts, 256)
    assert all(np.array_equal(together[i], language_id.profiles([t], 256)[0]) for i, t in enumerate(texts))


def test_one_known_language_is_always_predicted():
    rows = language_id.profiles(["uno dos", "tres"], 256)
    names, scores = language_id.Recogniser(rows, ["es", "es"], language_id.FAMILIES).predict(rows)
    assert list(names) == ["es", "es"] and (scores > 0.9).all()
