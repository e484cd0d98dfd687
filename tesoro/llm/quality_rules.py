"""Line-first cleaning: drop bad lines, then reject documents that lose too much of their text.

Every line is judged on its own: by punctuation (symbols stuck to words, shouting with exclamation marks), as
navigation (cells or links between bars), and as boilerplate (short lines with stock phrases of web pages).
A document is rejected if the failed lines hold more than a set share of its characters, if it has too few words,
or if too many of its words lie in runs of eight that the document repeats. Null and blank texts are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.llm.common import bind, split_words, whole_text

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
#: Stock phrases of web pages; a line fails on them only if it is short.
BOILERPLATE = (r"(?i)\b(cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)|enable javascript|"
               r"lorem ipsum|subscribe to our|sign up for|log ?in to|click here|read more|back to top|share this|skip to content)\b")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of eight words found at least twice in ``words``."""
    def covered(windows: Column) -> Column:
        # equal windows are neighbours once sorted; a start covers the words up to the next start, eight at most
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ordered, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(
            F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n))

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)), lambda _, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))

    zero = F.lit(0).cast("bigint")
    return F.when(F.size(words) <= WINDOW, zero).otherwise(bind(
        bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), zero).otherwise(covered(w))))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule. Blank lines pass."""
    n = F.char_length(line)
    bars = n - F.char_length(F.replace(line, F.lit("|"), F.lit("")))
    shouts = n - F.char_length(F.replace(line, F.lit("!"), F.lit("")))
    return ((bars >= 2) & (bars * 40 > n)) | ((shouts >= 4) & (shouts * 25 > n)) \
        | (line.rlike(SYMBOLS) & (F.regexp_count(line, F.lit(r"[#*$%&<>{}~^=\\]")) * 12 > n)) \
        | ((n <= 120) & line.rlike(BOILERPLATE))


def measure(text: Column, min_words: int = 20, max_repeated_percent: int = 30, max_lost_percent: int = 30) -> Column:
    """All counts, the verdict and the cleaned text of one text as a struct."""
    def judged(x: Column) -> Column:
        failed = (x["n_words"] < min_words) | (100 * x["n_repeat_words"] > max_repeated_percent * x["n_words"])
        lost = F.char_length(text) - F.char_length(x["clean_text"])
        return F.struct(x["n_words"].alias("n_words"), x["word_chars"].alias("word_chars"), x["n_symbols"].alias("n_symbols"),
                        x["n_dup_lines"].alias("n_dup_lines"), x["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                        (~failed & (100 * lost <= max_lost_percent * F.char_length(text))).alias("kept"), x["clean_text"].alias("clean_text"))

    def counted(words: Column, lines: Column) -> Column:
        worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            bind(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n").alias("clean_text"))

    return bind(bind(split_words(text), lambda words: bind(F.split(text, "\n"), lambda lines: counted(words, lines))), judged)


def judge_documents(docs: DataFrame, **limits: int) -> DataFrame:
    """``doc_id`` with the counts, the verdict (``base_failed``, ``kept``) and ``clean_text`` for every row of ``docs``."""
    return docs.select("doc_id", measure(whole_text(), **limits).alias("m")).select("doc_id", "m.*")


def keep_good_documents(docs: DataFrame, **limits: int) -> DataFrame:
    """The rows of ``docs`` that pass, without their failed lines, in the columns of ``docs``."""
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measure(whole_text(), **limits).alias("m")).where("m.kept")
    return judged.select(*[F.col("m.clean_text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
