"""Cleaning recipes for descriptions, built from the column functions.

Each recipe takes a DataFrame with a key and a text column and adds a cleaned
column. Steps that need a dictionary (stop words, lemmas, stems) go through
``StopWords`` / ``Lemmas``, which fold small dictionaries into the plan and
join large ones; every other step is a projection, so a recipe adds no
shuffle when its dictionaries are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators.dictionary import Lemmas, StopWords

_TOK = "_tokens"


def _finish(df: DataFrame, out: str, tokens: str = _TOK) -> DataFrame:
    return df.withColumn(out, T.join_tokens(F.col(tokens))).drop(tokens)


def clean_text(df: DataFrame, key: str, text: str, stop: StopWords, lemmas: Lemmas | None,
               out: str = "text") -> DataFrame:
    """Main recipe.

    blank symbols, split letters from digits, squeeze spaces, keep all-letter
    or all-digit tokens, drop stop words, lemmatise, upper-case, keep runs of
    three or more word characters; the result is joined with single spaces.
    Missing text is treated as empty.
    """
    df = df.withColumn(_TOK, T.letter_or_digit_tokens(text))
    df = stop.remove(df, _TOK, key)
    if lemmas is not None:
        df = lemmas.apply(df, _TOK, key)
    upper = F.upper(T.join_tokens(F.col(_TOK)))
    return df.withColumn(out, T.join_tokens(T.min_token_length(upper))).drop(_TOK)


def clean_text_ascii(df: DataFrame, key: str, text: str, stop: StopWords, lemmas: Lemmas | None,
                     out: str = "text") -> DataFrame:
    """ASCII recipe.

    delete symbols, split on whitespace, drop stop words and all-digit tokens,
    lemmatise, split letters from digits, drop later repeats.
    """
    df = df.withColumn(_TOK, T.words(T.delete_symbols(T.empty_if_null(text))))
    df = stop.remove(df, _TOK, key)
    df = df.withColumn(_TOK, T.drop_digit_tokens(F.col(_TOK)))
    if lemmas is not None:
        df = lemmas.apply(df, _TOK, key)
    df = df.withColumn(_TOK, F.array_distinct(T.split_tokens_letters_digits(F.col(_TOK))))
    return _finish(df, out)


def clean_text_keywords(df: DataFrame, key: str, text: str, stop: StopWords, lemmas: Lemmas | None,
                        out: str = "text") -> DataFrame:
    """Keyword recipe.

    split on whitespace, drop stop words, drop punctuation-only and web-address
    tokens, delete punctuation inside tokens, lemmatise, split letters from
    digits, drop later repeats.
    """
    df = df.withColumn(_TOK, T.words(T.empty_if_null(text)))
    df = stop.remove(df, _TOK, key)
    df = df.withColumn(_TOK, F.filter(
        F.col(_TOK),
        lambda t: ~t.rlike(r"^[!-/:-@\[-`{-~]+$") & ~t.startswith("http") & ~t.startswith("www.")))
    df = df.withColumn(_TOK, F.filter(F.transform(F.col(_TOK), T.delete_punctuation), lambda t: t != ""))
    if lemmas is not None:
        df = lemmas.apply(df, _TOK, key)
    df = df.withColumn(_TOK, F.array_distinct(T.split_tokens_letters_digits(F.col(_TOK))))
    return _finish(df, out)


def clean_text_stemmed(df: DataFrame, key: str, text: str, stop: StopWords, stems: Lemmas,
                       lemmas: Lemmas | None, out: str = "text", min_length: int = 3) -> DataFrame:
    """English-style recipe.

    punctuation to spaces, lower-case tokens, drop stop words, drop tokens
    shorter than ``min_length``, replace tokens by their stem (``stems`` maps
    form to stem), lemmatise (matching the upper-case token against the lemma
    forms, lower-casing the lemma), drop later repeats.
    """
    df = df.withColumn(_TOK, T.tokenize(T.blank_punctuation(T.empty_if_null(text))))
    df = stop.remove(df, _TOK, key)
    df = df.withColumn(_TOK, F.filter(F.col(_TOK), lambda t: F.length(t) >= min_length))
    df = stems.apply(df, _TOK, key)
    if lemmas is not None:
        df = lemmas.apply(df, _TOK, key, probe=F.upper)
        df = df.withColumn(_TOK, F.transform(F.col(_TOK), F.lower))
    df = df.withColumn(_TOK, F.array_distinct(F.col(_TOK)))
    return _finish(df, out)
