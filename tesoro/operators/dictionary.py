"""Token dictionaries: stop-word lists and word-form to lemma tables.

A dictionary is applied to an array-of-tokens column. Two strategies give the
same result:

- *literal*: when the dictionary has at most ``literal_cap`` rows it is read
  once (its size is counted first) and folded into the plan as constants, so
  the lookup runs inside the projection with no shuffle. Spark turns a large
  ``isin`` into a hashed set. It reads a map entry by entry, though, so word
  forms are dealt over many small maps by their checksum.
- *join*: above the cap, tokens are exploded with their positions, joined to
  the dictionary (broadcast or shuffled, as AQE decides from runtime sizes),
  and regrouped by the row key in position order.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LITERAL_CAP = 20_000
FORMS_PER_MAP = 8


def bounded_rows(df: DataFrame, cap: int) -> list | None:
    """The rows of ``df`` if there are at most ``cap`` of them, else None."""
    rows = df.limit(cap + 1).collect()
    return rows if len(rows) <= cap else None


def dealt(mapping: dict[str, str]) -> list[dict[str, str]]:
    """The entries of ``mapping`` in small parts; a form lies in the part that its checksum names."""
    parts = [{} for _ in range(1 + len(mapping) // FORMS_PER_MAP)]
    for form in sorted(mapping):
        parts[crc32(form.encode()) % len(parts)][form] = mapping[form]
    return parts


class StopWords:
    """A stop-word set; a token is a stop word when ``probe(token)`` is in it."""

    def __init__(self, words: DataFrame, column: str = "word", literal_cap: int = LITERAL_CAP,
                 probe: Callable[[Column], Column] = F.lower):
        self.table = words.select(F.col(column).alias("_stop")).distinct()
        rows = bounded_rows(self.table, literal_cap)
        self.values = None if rows is None else sorted(r["_stop"] for r in rows)
        self.probe = probe

    @property
    def is_literal(self) -> bool:
        return self.values is not None

    def predicate(self) -> Callable[[Column], Column]:
        """A token predicate: true for stop words (literal strategy only)."""
        values = self.values or []
        if not values:
            return lambda t: F.lit(False)
        return lambda t: self.probe(t).isin(values)

    def remove(self, df: DataFrame, tokens: str, key: str, out: str | None = None) -> DataFrame:
        """Drop stop words from array column ``tokens``; survivors keep their order."""
        out = out or tokens
        if self.is_literal:
            is_stop = self.predicate()
            return df.withColumn(out, F.filter(F.col(tokens), lambda t: ~is_stop(t)))
        exploded = _explode(df, key, tokens)
        kept = exploded.join(self.table, self.probe(F.col("_tok")) == F.col("_stop"), "left_anti")
        return _regroup(df, kept, key, tokens, out)


class Lemmas:
    """A word-form to lemma table; tokens equal to a form are replaced by its lemma."""

    def __init__(self, table: DataFrame, form: str = "form", lemma: str = "lemma",
                 literal_cap: int = LITERAL_CAP):
        self.table = table.select(F.col(form).alias("_form"), F.col(lemma).alias("_lemma")).dropDuplicates(["_form"])
        rows = bounded_rows(self.table, literal_cap)
        self.mapping = None if rows is None else {r["_form"]: r["_lemma"] for r in rows}

    @property
    def is_literal(self) -> bool:
        return self.mapping is not None

    def lemma_of(self) -> Callable[[Column], Column]:
        """A Column function giving the lemma of a form, or NULL for other tokens."""
        mapping = self.mapping or {}
        if not mapping:
            return lambda t: F.lit(None).cast("string")
        parts = dealt(mapping)
        maps = F.array(*[F.map_from_arrays(*[F.lit(list(x)).cast("array<string>") for x in (p.keys(), p.values())]) for p in parts])
        return lambda t: F.try_element_at(F.get(maps, (F.crc32(t) % len(parts)).cast("int")), t)

    def lookup(self) -> Callable[[Column], Column]:
        """A Column function giving the lemma of a token, or the token itself."""
        lemma_of = self.lemma_of()
        return lambda t: F.coalesce(lemma_of(t), t)

    def apply(self, df: DataFrame, tokens: str, key: str, out: str | None = None,
              probe: Callable[[Column], Column] | None = None) -> DataFrame:
        """Replace tokens of array column ``tokens`` by their lemma.

        ``probe`` maps a token to the form looked up (identity by default).
        """
        out = out or tokens
        probe = probe or (lambda t: t)
        if self.is_literal:
            lemma_of = self.lemma_of()
            return df.withColumn(out, F.transform(F.col(tokens), lambda t: F.coalesce(lemma_of(probe(t)), t)))
        exploded = _explode(df, key, tokens)
        joined = exploded.join(self.table, probe(F.col("_tok")) == F.col("_form"), "left").withColumn(
            "_tok", F.coalesce(F.col("_lemma"), F.col("_tok")))
        return _regroup(df, joined, key, tokens, out)


def _explode(df: DataFrame, key: str, tokens: str) -> DataFrame:
    return df.select(key, F.posexplode(tokens).alias("_pos", "_tok"))


def _regroup(df: DataFrame, pieces: DataFrame, key: str, tokens: str, out: str) -> DataFrame:
    grouped = pieces.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_pairs"))
    grouped = grouped.select(key, F.transform("_pairs", lambda p: p["_tok"]).alias("_new"))
    joined = df.join(grouped, key, "left")
    return joined.withColumn(out, F.coalesce(F.col("_new"), F.array().cast("array<string>"))).drop("_new")
