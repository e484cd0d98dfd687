"""Column-to-Column text functions for descriptions.

Every function here is a built-in Spark expression (regular expressions,
arrays and higher-order functions), so it runs inside the JVM with no Python
evaluation. Spark's ``\\w``, ``\\s`` and ``\\b`` are ASCII-only, so Unicode
classes (``\\p{L}``, ``\\p{N}``, ``(?U)``) are spelled out where the
semantics are Unicode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by blank_symbols besides ASCII letters and digits: the
# Spanish accented vowels and ñ, lower and upper case.
SPANISH_LETTERS = "áéíóúñÁÉÍÓÚÑ"

# The 32 ASCII punctuation characters, as a regex character class.
ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"

# Upper-case prefixes at which a keyword may not start (see extract_keywords).
BLOCKED_PREFIXES = ("CTA", "RES", "AGO", "PAG")

WHITESPACE_RUN = r"(?U)\s+"
NON_WHITESPACE_RUN = r"(?U)\S+"
WORD_RUN_3 = r"[\p{L}\p{N}_]{3,}"
LETTER_DIGIT_BOUNDARY = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
# Whole runs of letters or of digits. Between an accented letter and a digit there is no boundary, so runs that meet there are neither.
_LETTERS = f"[A-Za-z{SPANISH_LETTERS}]"
LETTER_OR_DIGIT_RUN = (f"(?<!{_LETTERS})(?!(?<=[0-9])[{SPANISH_LETTERS}]){_LETTERS}++(?!(?<=[{SPANISH_LETTERS}])[0-9])"
                       f"|(?<![0-9{SPANISH_LETTERS}])[0-9]++(?![{SPANISH_LETTERS}])")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c: Column | str) -> Column:
    """Missing text as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def blank_symbols(c: Column | str, keep: str = SPANISH_LETTERS) -> Column:
    """Each character outside ASCII letters, digits and ``keep`` becomes one space."""
    return F.regexp_replace(_col(c), f"[^A-Za-z0-9{keep}]", " ")


def delete_symbols(c: Column | str) -> Column:
    """Delete all but ASCII letters, digits and (Unicode) whitespace."""
    return F.regexp_replace(_col(c), r"(?U)[^A-Za-z0-9\s]", "")


def blank_punctuation(c: Column | str) -> Column:
    """Each ASCII punctuation character becomes one space."""
    return F.regexp_replace(_col(c), ASCII_PUNCT_CLASS, " ")


def delete_punctuation(c: Column | str) -> Column:
    """Remove ASCII punctuation characters."""
    return F.regexp_replace(_col(c), ASCII_PUNCT_CLASS, "")


def split_letters_digits(c: Column | str) -> Column:
    """One space at every ASCII letter/digit boundary, in both directions."""
    return F.regexp_replace(_col(c), LETTER_DIGIT_BOUNDARY, " ")


def squeeze_spaces(c: Column | str) -> Column:
    """Collapse whitespace runs into one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def words(c: Column | str) -> Column:
    """Maximal runs of non-whitespace, in order; empty for null text."""
    return F.regexp_extract_all(empty_if_null(c), F.lit(NON_WHITESPACE_RUN), 0)


def word_count(c: Column | str) -> Column:
    """Number of non-whitespace runs; 0 for null or empty text."""
    return F.regexp_count(empty_if_null(c), F.lit(NON_WHITESPACE_RUN)).cast("int")


def char_count(c: Column | str) -> Column:
    """Number of characters; 0 for null text."""
    return F.length(empty_if_null(c)).cast("int")


def tokenize(c: Column | str) -> Column:
    """Lower-case the text and split it into non-whitespace tokens."""
    return words(F.lower(empty_if_null(c)))


def runs(c: Column | str, pattern: str) -> Column:
    """All matches of ``pattern`` in the text, in order."""
    return F.regexp_extract_all(empty_if_null(c), F.lit(pattern), 0)


def alnum_tokens(c: Column | str) -> Column:
    """Maximal runs of ``[a-z0-9]`` in the lower-cased text."""
    return runs(F.lower(empty_if_null(c)), "[a-z0-9]+")


def min_token_length(c: Column | str) -> Column:
    """Runs of three or more Unicode letters, digits or underscores."""
    return runs(c, WORD_RUN_3)


def keep_token_kinds(tokens: Column) -> Column:
    """Keep tokens made wholly of Unicode letters or wholly of decimal digits."""
    return F.filter(tokens, lambda t: t.rlike(r"^\p{L}+$") | t.rlike(r"^\p{Nd}+$"))


def letter_or_digit_tokens(c: Column | str) -> Column:
    """What ``keep_token_kinds`` keeps of the words once symbols are blank and letters are split from digits, found in one pass."""
    return runs(c, LETTER_OR_DIGIT_RUN)


def drop_digit_tokens(tokens: Column) -> Column:
    """Drop tokens made wholly of decimal digits."""
    return F.filter(tokens, lambda t: ~t.rlike(r"^\p{Nd}+$"))


def keyword_pattern(blocked: Sequence[str] = BLOCKED_PREFIXES) -> str:
    """Upper-case alphanumeric runs of 3+ that do not start at a blocked prefix.

    A run that would start at a blocked prefix is retried one character to the
    right, so blocked words are clipped, not removed (``RES1313`` gives
    ``ES1313``).
    """
    return "(?!" + "|".join(blocked) + ")[A-Z0-9]{3,}"


def extract_keywords(c: Column | str, blocked: Sequence[str] = BLOCKED_PREFIXES) -> Column:
    """Keywords of the upper-cased text, in order, repeats kept."""
    return runs(F.upper(empty_if_null(c)), keyword_pattern(blocked))


def join_tokens(tokens: Column) -> Column:
    """Tokens joined with single spaces."""
    return F.array_join(tokens, " ")


def split_tokens_letters_digits(tokens: Column) -> Column:
    """Split each token at ASCII letter/digit boundaries and flatten."""
    return F.flatten(F.transform(tokens, lambda t: F.split(split_letters_digits(t), " ")))
