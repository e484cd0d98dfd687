"""Column helpers shared by the corpus operators; all of them stay inside Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` mentions it.

    A column expression that is repeated, or used inside a lambda, would be computed anew for each
    mention or element; as a lambda argument it is computed once.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; an empty array for blank texts."""
    return bind(F.btrim(text, F.lit(SPACE_CHARS)),
                lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE + "+")))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is (``lower`` is that for pure ASCII, and faster)."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def shingle_hashes(words: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` consecutive words; shorter non-empty texts give one hash of all their words."""
    return bind(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                .when(F.size(w) <= k, F.array(F.xxhash64(w)))
                .otherwise(F.transform(F.slice(w, 1, F.size(w) - (k - 1)),
                                       lambda _, i: F.xxhash64(F.slice(w, i + 1, k)))))


def running(values: Column, join: Callable[[Column, Column], Column], first: int = 0, chunk: int = 256) -> Column:
    """For an array of longs, the elements before each one joined to ``first`` by ``join``.

    Results are gathered in chunks, so that a very long array isn't copied whole for each element.
    """
    state = "struct<at:bigint,part:array<bigint>,parts:array<array<bigint>>>"
    zero = F.struct(F.lit(first).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("part"),
                    F.array().cast("array<array<bigint>>").alias("parts")).cast(state)

    def step(s: Column, n: Column) -> Column:
        full = F.size(s["part"]) >= chunk
        return F.struct(join(s["at"], n).alias("at"),
                        F.when(full, F.array(s["at"])).otherwise(F.array_append(s["part"], s["at"])).alias("part"),
                        F.when(full, F.array_append(s["parts"], s["part"])).otherwise(s["parts"]).alias("parts")).cast(state)

    return F.aggregate(values, zero, step, lambda s: F.flatten(F.array_append(s["parts"], s["part"])))


def running_starts(lengths: Column, chunk: int = 256) -> Column:
    """For an array of longs, the sum of the elements before each one."""
    return running(lengths, lambda total, n: total + n, chunk=chunk)


def replace_text(docs: DataFrame, text: Column, keep: Column | None = None) -> DataFrame:
    """``docs`` with its columns in place, ``text`` replaced, and only rows where ``keep`` holds."""
    out = docs if keep is None else docs.where(keep)
    return out.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
