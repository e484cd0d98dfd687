"""Worked examples of the text functions and cleaning recipes, with null, empty and accented input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators import cleaning, dictionary
from tesoro.operators.dictionary import Lemmas, StopWords


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("out")).first()["out"]


@pytest.mark.parametrize("fn, text, expected", [
    (T.blank_symbols, "año-2023/pingüino", "año 2023 ping ino"),
    (T.delete_symbols, "año-2023 obra", "ao2023 obra"),
    (T.split_letters_digits, "RES77CTA5001OBRA a1b2 café2", "RES 77 CTA 5001 OBRA a 1 b 2 café2"),
    (T.squeeze_spaces, "  a\t\tb \n c  ", "a b c"),
    (T.blank_punctuation, "a,b.c-d'e", "a b c d e"),
])
def test_string_functions(spark, fn, text, expected):
    assert one(spark, text, fn) == expected


def test_null_stays_null(spark):
    assert one(spark, None, T.blank_symbols) is None
    assert one(spark, None, T.squeeze_spaces) is None


def test_min_token_length_keeps_accented_runs(spark):
    assert one(spark, "AÑO ÚNICO de 12 123", lambda c: T.join_tokens(T.min_token_length(c))) == "AÑO ÚNICO 123"


def test_keywords_clip_blocked_prefixes(spark):
    got = one(spark, "PAGO PAGOS AGOSTO CTA CTA99 RESMA PAGARE", lambda c: T.join_tokens(T.extract_keywords(c)))
    assert got == "GOS GOSTO TA99 ESMA AGARE"


def test_distinct_keywords_keep_first_occurrence(spark):
    got = one(spark, "RES4021 -310-24-OBRA X-SUR-FC7-310",
              lambda c: T.join_tokens(F.array_distinct(T.extract_keywords(c))))
    assert got == "ES4021 310 OBRA SUR FC7"


def test_token_kinds(spark):
    got = one(spark, "RES4021 café2 N° S/ OBRA 2023 año", lambda c: T.join_tokens(T.keep_token_kinds(T.words(c))))
    assert got == "OBRA 2023 año"


def test_counts_of_empty_and_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("a bc",)], "s string")
    rows = df.select(T.char_count("s").alias("c"), T.word_count("s").alias("w")).collect()
    assert [(r.c, r.w) for r in rows] == [(0, 0), (0, 0), (3, 0), (4, 2)]


def _stop(spark, words):
    return StopWords(spark.createDataFrame([(w,) for w in words], "word string"))


def test_remove_stopwords_case_insensitive(spark):
    stop = _stop(spark, ["de", "la"])
    df = spark.createDataFrame([(1, "Pago DE la Obra")], "k int, s string").withColumn("t", T.words("s"))
    assert stop.remove(df, "t", "k").first()["t"] == ["Pago", "Obra"]


def test_clean_text_recipe(spark):
    stop = _stop(spark, ["de", "la"])
    df = spark.createDataFrame([(1, "RES77CTA5001obra de la ruta-04/2023 café2"), (2, None)], "k int, s string")
    out = {r.k: r.text for r in cleaning.clean_text(df, "k", "s", stop, None).collect()}
    assert out == {1: "RES CTA 5001 OBRA RUTA 2023", 2: ""}


def test_lemmas_literal_and_join_paths_agree(spark):
    # made-up forms and lemmas for the test
    table = spark.createDataFrame([("OBRAS", "OBRA"), ("pagos", "PAGO")], "form string, lemma string")
    df = spark.createDataFrame([(1, "OBRAS x pagos OBRAS"), (2, ""), (3, None)], "k int, s string").withColumn(
        "t", T.words("s"))
    literal = Lemmas(table).apply(df, "t", "k").orderBy("k").collect()
    joined = Lemmas(table, literal_cap=0).apply(df, "t", "k").orderBy("k").collect()
    assert [r.t for r in literal] == [["OBRA", "x", "PAGO", "OBRA"], [], []]
    assert [r.t for r in joined] == [r.t for r in literal]


def test_stopword_literal_and_join_paths_agree(spark):
    words = spark.createDataFrame([("de",), ("la",)], "word string")
    df = spark.createDataFrame([(1, "a DE b la c"), (2, "de")], "k int, s string").withColumn("t", T.words("s"))
    a = StopWords(words).remove(df, "t", "k").orderBy("k").collect()
    b = StopWords(words, literal_cap=0).remove(df, "t", "k").orderBy("k").collect()
    assert [r.t for r in a] == [["a", "b", "c"], []]
    assert [r.t for r in b] == [r.t for r in a]


def test_a_lemma_is_looked_up_among_few_forms(spark):
    mapping = {f"ñandú{i}": f"ave{i}" for i in range(3_000)} | {"sin": None, "": "vacío"}
    assert max(map(len, dictionary.dealt(mapping))) < 40
    forms = spark.createDataFrame(list(mapping.items()), "form string, lemma string")
    words = ["ñandú0", "ñandú2999", "otra", "sin", "", None]
    found = dictionary.Lemmas(forms).apply(spark.createDataFrame([(1, words)], "k int, t array<string>"), "t", "k").first().t
    assert found == ["ave0", "ave2999", "otra", "sin", "vacío", None]
