"""Finding and masking credentials in texts.

Three forms are recognised by pattern: an assignment such as ``token = ...``, a cloud access key, and a long
hexadecimal string. Other secrets have no form of their own but look random, so every long candidate string
is also measured: a window slides over it and keeps the Shannon entropy of its characters up to date from the
counts of the character that enters and the one that leaves. Each character class (hexadecimal, base 64) has
its own window and threshold. Strings that are plain words, numbers or UUIDs as a whole are left out, and so are
those whose random part is a placeholder.

Null and blank texts have no spans. Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.llm.common import bind, replace_text, running, running_starts, whole_text

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one alphabet: their pattern, the window length and the bits a character that count as random."""

    kind: str
    pattern: str
    window: int
    bits: float


CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])", 20, 3.0),
    CharacterClass("random_base64", r"[A-Za-z0-9+/_-]{24,}", 24, 3.9),
)
#: No pattern repeats a group, as matching one would take a deeper stack for each repeat and end the process on a long text.
#: Whole candidates that aren't secrets: words (in one case, or with capitals where words start), numbers, UUIDs, lower-case paths and names.
ALLOWED = (
    r"^(?!.*(?:[a-z][A-Z](?![a-z])|[A-Z]{2}[a-z]))[A-Za-z_/+-]+$",
    r"^[0-9/_+-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(?!.*(?:[a-z][0-9]|[0-9][a-z]))(?![/_-])[a-z0-9/_-]+(?<![/_-])$",
)
#: Random parts that aren't secrets: with a word such as EXAMPLE grown into the string, or long filling. A word that stands
#: by itself, as in a path, says nothing about the string beside it, and a few equal characters also occur by chance.
PLACEHOLDERS = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*(?:[0-9]|[a-z][A-Z]{2}|[A-Z]{2}[a-z]))[A-Za-z0-9]*(?i:example|placeholder)",
    r"(?i)x{8}|0{8}",
)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as ``array<struct<start, value>>``.

    The gaps between matches come from splitting at the same pattern; their lengths give the positions.
    """
    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.zip_with(gaps, found, lambda g, m: F.struct(F.char_length(g).cast("bigint").alias("gap"), m.alias("value")))
        return bind(pairs, lambda p: F.zip_with(
            p, running_starts(F.transform(p, lambda x: x["gap"] + F.char_length(x["value"]))),
            lambda x, before: F.struct((before + x["gap"]).alias("start"), x["value"].alias("value"))))

    none = F.array().cast("array<struct<start:bigint,value:string>>")
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)))


def _span(start: Column, end: Column, kind: str, rank: int) -> Column:
    return F.struct(start.cast("bigint").alias("start"), F.lit(rank).alias("rank"), end.cast("bigint").alias("end"), F.lit(kind).alias("kind"))


def _random_part(value: Column, of: CharacterClass) -> Column:
    """``struct<first, last>``: starts of the first and last window of ``value`` with enough entropy, or null.

    The state holds the window's characters and the sum of c * log2(c) over its character counts c.
    """
    w = of.window
    most = (F.log2(F.lit(float(w))) - of.bits) * w  # the sum is this small exactly if the entropy is high enough
    kind = "struct<window:string,total:double,i:int,first:int,last:int>"
    zero = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0).alias("i"),
                    F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last")).cast(kind)

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return (F.length(window) - F.length(F.replace(window, char, F.lit("")))).cast("double")

    def step(s: Column, char: Column) -> Column:
        full = F.length(s["window"]) == w
        leaving = F.substring(s["window"], 1, 1)
        c_out = count(s["window"], leaving)
        kept = F.when(full, F.substring(s["window"], 2, w)).otherwise(s["window"])
        total = s["total"] - F.when(full, weight(c_out) - weight(c_out - 1)).otherwise(0.0)
        return bind(F.struct(kept.alias("kept"), total.alias("total")), lambda x: bind(count(x["kept"], char), lambda c_in: bind(
            x["total"] + weight(c_in + 1) - weight(c_in), lambda now: bind(
                (s["i"] + 1 >= w) & (now <= most + F.lit(1e-9)), lambda random: F.struct(
                    F.concat(x["kept"], char).alias("window"), now.alias("total"), (s["i"] + 1).alias("i"),
                    F.when(random, F.coalesce(s["first"], s["i"] + 1 - w)).otherwise(s["first"]).alias("first"),
                    F.when(random, s["i"] + 1 - w).otherwise(s["last"]).alias("last")).cast(kind)))))

    return F.aggregate(F.split(value, ""), zero, step, lambda s: F.when(s["first"].isNotNull(), F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def secret_spans(text: Column, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED,
                 placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """All spans in ``text`` by start, then kind. A random string that lies within another span isn't repeated."""
    def fixed(pattern: str, kind: str, rank: int) -> Column:
        return F.transform(matches(text, pattern), lambda m: _span(m["start"], m["start"] + F.char_length(m["value"]), kind, rank))

    assigned = F.transform(
        F.filter(matches(text, ASSIGNMENT), lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= 6),
        lambda m: _span(m["start"], m["start"] + F.char_length(m["value"]), "assign", 0))
    found = [assigned, fixed(ACCESS_KEY, "access", 1), fixed(HEX_STRING, "hex", 2)]
    listed, filled = ("|".join(f"(?:{p})" for p in patterns) or r"(?!)" for patterns in (allowed, placeholders))
    for rank, of in enumerate(classes, start=len(BASE_KINDS)):
        candidates = F.filter(matches(text, of.pattern), lambda m: ~m["value"].rlike(listed))
        parts = F.transform(candidates, lambda m: F.struct(m["start"].alias("start"), m["value"].alias("value"), _random_part(m["value"], of).alias("part")))
        random = F.filter(parts, lambda p: p["part"].isNotNull() & ~F.substring(
            p["value"], p["part"]["first"] + 1, p["part"]["last"] - p["part"]["first"] + of.window).rlike(filled))
        found.append(F.transform(random, lambda p: _span(
            p["start"] + p["part"]["first"], p["start"] + p["part"]["last"] + of.window, of.kind, rank)))

    return F.sort_array(uncovered(F.concat(*found).cast(SPANS)))


def with_reach(spans: Column) -> Column:
    """Each of the sorted ``spans`` with ``reach``, the furthest end of those before it (-1 for the first)."""
    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest, first=-1)
    return F.zip_with(spans, reach, lambda s, r: F.struct(s.alias("span"), r.alias("reach")))


def uncovered(spans: Column) -> Column:
    """``spans`` without the random strings that another span covers whole; of equal ones, the first kind stays."""
    # the longest first among those that start together, so that whatever covers a span comes before it
    ordered = F.transform(
        F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["rank"].alias("rank"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), (-s["back"]).alias("end"), s["kind"].alias("kind")))
    kept = bind(ordered, lambda o: F.filter(with_reach(o), lambda x: (x["span"]["rank"] < len(BASE_KINDS)) | (x["span"]["end"] > x["reach"])))
    return F.transform(kept, lambda x: x["span"])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (structs of start, rank, end, kind) of every row of ``docs``."""
    return docs.select("doc_id", secret_spans(whole_text()).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping spans share one. Texts without secrets, nulls included, stay."""
    def masked(spans: Column) -> Column:
        pieces = F.transform(spans, lambda s, i: F.concat(
            F.substring(F.col("text"), (F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) + 1).cast("int"),
                        (s["start"] - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))).cast("int")), F.lit(mask)))
        last = F.get(spans, F.size(spans) - 1)["end"]
        return F.concat(F.array_join(pieces, ""), F.substring(F.col("text"), (last + 1).cast("int"), F.char_length("text")))

    return replace_text(docs, bind(disjoint(secret_spans(whole_text())), lambda s: F.when(F.size(s) == 0, F.col("text")).otherwise(masked(s))))


def disjoint(spans: Column) -> Column:
    """Sorted spans with those that overlap merged into one, as ``array<struct<start, end>>``."""
    def merged(every: Column, first: Column) -> Column:
        """``first``: the spans that begin after all before them have ended. What the next of them found reached is where each one's group ends."""
        return F.transform(first, lambda x, i: F.struct(
            x["span"]["start"].alias("start"), F.coalesce(F.get(first, i + 1)["reach"], F.array_max(F.transform(every, lambda s: s["end"]))).alias("end")))

    return bind(spans, lambda every: bind(F.filter(with_reach(every), lambda x: x["span"]["start"] >= x["reach"]), lambda first: merged(every, first)))
