"""The language of a text, found from its language family down.

A text enters as the square roots of the shares of its letter sequences (three and four bytes, blanks around words
included), by which long and short texts are alike in scale. Linear support vector machines first choose the
family. Within a family, whose languages resemble each other, one machine for every two languages votes.

Languages are learnt from a bounded sample of labelled texts, each taken whole and once more as a short piece, so that short
texts are recognised too. ``FAMILIES`` names the families of common languages; any other language is a family by itself.

Null texts and those without a letter are ``und`` with a score of 0, and so is every text if no labelled text has a letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.word_arrays import byte_table, some_at_a_time

#: Families of languages by their two-letter codes.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he mt am",
    "indic": "hi bn ur pa mr gu ne",
}
UNKNOWN = "und"
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class Settings:
    """``features`` is a power of two; ``per_language`` bounds the texts learnt from, ``piece`` is the length of a short piece in characters."""

    features: int = 1 << 12
    per_language: int = 300
    piece: int = 80
    steps: int = 120
    decay: float = 1e-4
    sharpness: float = 4.0


def profiles(texts: Sequence[str | None], features: int) -> np.ndarray:
    """A row of ``features`` numbers for each text: square roots of the shares of its letter sequences."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    text = LETTERS[np.frombuffer(b"   ".join([b"", *parts, b""]), np.uint8)].astype(np.uint32)
    owner = np.repeat(np.arange(len(parts)), [len(p) + 3 for p in parts])
    text = text[2:]  # each text now has one blank before it and two after, so that no sequence reaches into the next text
    n = len(owner) - 2
    owner = owner[:n]
    letter = text[1:n + 1] != 32  # sequences begin with a letter, or with the blank before one
    counts = np.zeros(len(parts) * features, np.int64)
    for size in (3, 4):
        codes = np.zeros(n, np.uint32)
        for i in range(size):
            codes = codes * np.uint32(0x01000193) + text[i:i + n]
        slots = (codes * np.uint32(0x9E3779B1)) >> np.uint32(33 - features.bit_length())
        counts += np.bincount((owner * features + slots)[letter], minlength=len(counts))
    counts = counts.reshape(len(parts), features).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def fit_machine(rows: np.ndarray, positive: np.ndarray, by: Settings) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, both sides counting alike."""
    mean = rows.mean(0)
    x = np.hstack((rows - mean, np.ones((len(rows), 1), np.float32)))
    y = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    steepest = 2 * np.square(x).sum(1).max() + by.decay
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(1, by.steps + 1):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        slope = -2 * x.T @ (weight * slack * y) + by.decay * ahead
        new = ahead - slope / steepest
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w[:-1], float(w[-1] - w[:-1] @ mean)


class Recogniser:
    """One machine for each family against the rest, and one for every two languages of a family."""

    def __init__(self, rows: np.ndarray, languages: Sequence[str], families: dict[str, str], by: Settings = Settings()) -> None:
        self.by = by
        languages = np.array(languages)
        of = {code: name for name, codes in families.items() for code in codes.split()}
        family = np.array([of.get(lang, lang) for lang in languages])
        self.families = sorted(set(family))
        self.members = [sorted(set(languages[family == f])) for f in self.families]
        machines = [fit_machine(rows, family == f, by) for f in self.families] if len(self.families) > 1 else []
        for members in self.members:
            for a, b in combinations(members, 2):
                pair = np.isin(languages, (a, b))
                machines.append(fit_machine(rows[pair], languages[pair] == a, by))
        self.weights = np.stack([m[0] for m in machines], 1) if machines else np.zeros((rows.shape[1], 0), np.float32)
        self.offsets = np.array([m[1] for m in machines], np.float32)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how sure it is: the lesser of the family's lead and that over the closest other language."""
        margins = rows @ self.weights + self.offsets
        size = len(self.families) if len(self.families) > 1 else 0
        chosen, lead = np.zeros(len(rows), int), np.full(len(rows), np.inf)
        if size:
            chosen = margins[:, :size].argmax(1)
            ranked = np.sort(margins[:, :size], 1)
            lead = (ranked[:, -1] - ranked[:, -2]) / 2
        names, at = np.empty(len(rows), object), size
        for number, members in enumerate(self.members):
            own = np.flatnonzero(chosen == number)
            pairs = list(combinations(range(len(members)), 2))
            duels = np.full((len(own), len(members), len(members)), np.inf)
            for a, b in pairs:
                duels[:, a, b] = margins[own, at]
                duels[:, b, a] = -margins[own, at]
                at += 1
            # most duels won, then the clearest
            best = ((duels > 0).sum(2) + 0.5 * np.tanh(np.where(np.isinf(duels), 0, duels).sum(2))).argmax(1)
            names[own] = np.array(members, object)[best]
            lead[own] = np.minimum(lead[own], duels[np.arange(len(own)), best].min(1))
        return names, 1 / (1 + np.exp(-self.by.sharpness * np.clip(lead, -20, 20)))


def labelled_profiles(docs: DataFrame, may_learn: Column, by: Settings) -> tuple[np.ndarray, list[str]]:
    """Profiles and languages of up to ``per_language`` texts of each language, in the order of a hash of their ids, and of a piece of each.

    The texts become profiles on the executors; only those reach the driver.
    """
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    able = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    chosen = able.select("doc_id", "lang", nth.alias("nth")).where(F.col("nth") <= by.per_language).select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("chosen_lang"))
    text = F.lower("text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - by.piece, F.lit(1))).cast("int") + 1
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("doc_id", "chosen_lang", F.explode(F.array(text, F.substring(text, start, F.lit(by.piece)))).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in some_at_a_time(batch.column("text"), 1_000_000):
                rows = profiles(some, by.features).astype(np.float16)
                own = batch.slice(at, len(some))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("chosen_lang"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["doc_id", "lang", "profile"])

    found = texts.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, profile binary").collect()
    found.sort(key=lambda r: (r.lang, r.doc_id, r.profile))
    return np.frombuffer(b"".join(r.profile for r in found), np.float16).reshape(len(found), by.features).astype(np.float32), [r.lang for r in found]


def identify_languages(spark: SparkSession, docs: DataFrame, may_learn: Column, families: dict[str, str] = FAMILIES, by: Settings = Settings()) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs`` (``doc_id, text, lang``); ``lang`` is only read where ``may_learn`` holds."""
    rows, languages = labelled_profiles(docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")), may_learn, by)
    fitted = spark.sparkContext.broadcast(Recogniser(rows, languages, families, by) if languages else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in some_at_a_time(batch.column("text"), 1_000_000):
                own = batch.slice(at, len(some))
                names, scores = np.full(len(some), UNKNOWN, object), np.zeros(len(some))
                known = np.flatnonzero(own.column("letters").to_numpy(zero_copy_only=False))
                if fitted.value and len(known):
                    names[known], scores[known] = fitted.value.predict(profiles([some[i] for i in known], by.features))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    asked = docs.select("doc_id", F.lower(text).alias("text"), F.coalesce(text.rlike(HAS_LETTER), F.lit(False)).alias("letters"))
    return asked.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
