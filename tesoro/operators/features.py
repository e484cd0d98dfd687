"""The order feature table and its four scenarios.

``OrderFeatures.fit`` learns everything that depends on data from the rows
it is given (training rows): label codes, dummy categories, the class
lexicon and the mean and deviation of each class score. ``transform`` then
builds, for any rows:

- numeric codes and one 0/1 column per coded-column category (``base``),
- four text statistics and one standardised class score per code (``scores``),
- a TF-IDF vector of the description (``tfidf``, and with the rest ``full``).

The lexicon is a table that grows with the data; it is joined, never read
to the driver. Label codes and categories are small and bounded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators import cleaning
from tesoro.operators import encoders as E
from tesoro.operators import lexicon as L
from tesoro.operators.dictionary import Lemmas, StopWords

SCENARIOS = ("base", "scores", "full", "tfidf")
TEXT_STATS = ("description_size", "description_words_count", "text_size", "text_words_count")


class OrderFeatures:
    """Estimator of the order feature table."""

    def __init__(self, key: str, text: str, label: str, coded: Sequence[str], numeric: Sequence[str],
                 stop: StopWords, lemmas: Lemmas | None):
        self.key, self.text, self.label = key, text, label
        self.coded, self.numeric = list(coded), list(numeric)
        self.stop, self.lemmas = stop, lemmas

    def tokens(self, df: DataFrame) -> DataFrame:
        """Add lexicon ``tokens``: [a-z0-9] runs of the lower-cased text less stop words. Rows that have them stay as they are."""
        if "tokens" in df.columns:
            return df
        return self.stop.remove(df.withColumn("tokens", T.alnum_tokens(self.text)), "tokens", self.key)

    def fit(self, train: DataFrame, codes: DataFrame) -> "OrderFeaturesModel":
        """Fit on labelled training rows; ``codes`` is the ``(label, target)`` table."""
        code_rows = codes.select(self.label, "target").orderBy("target").collect()
        labels = [r[0] for r in code_rows]
        cats = E.categories(train, self.coded)
        coded = L.attach_codes(train, codes, self.label)
        toks = self.tokens(coded)
        lexicon = L.class_lexicon(toks.withColumn("_t", F.col("target")), self.key, "_t", "tokens").withColumnRenamed(
            "_t", "target")
        model = OrderFeaturesModel(self, labels, cats, lexicon, [], [])
        scores = model.raw_scores(toks)
        n = len(labels)
        stats = scores.agg(*[F.avg(f"score_{i}").alias(f"m{i}") for i in range(n)],
                           *[F.stddev_pop(f"score_{i}").alias(f"s{i}") for i in range(n)]).first()
        model.means = [float(stats[f"m{i}"] or 0.0) for i in range(n)]
        model.stds = [float(stats[f"s{i}"] or 0.0) for i in range(n)]
        return model


class OrderFeaturesModel:
    """A fitted order feature table."""

    def __init__(self, spec: OrderFeatures, labels: list, categories: dict, lexicon: DataFrame,
                 means: list, stds: list):
        self.spec, self.labels, self.categories, self.lexicon = spec, labels, categories, lexicon
        self.means, self.stds = means, stds

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    def raw_scores(self, toks: DataFrame) -> DataFrame:
        """``(key, score_0..score_{K-1})`` for rows with ``tokens``; rows with no match get 0."""
        key = self.spec.key
        return L.wide_scores(L.occurrences(toks, [key], "tokens"), self.lexicon, key, "target", list(range(self.n_classes)))

    def dummy_names(self) -> list[str]:
        return [name for _, _, name in E.dummy_slots(self.categories)]

    def numeric_names(self) -> list[str]:
        return list(self.spec.numeric)

    def score_names(self) -> list[str]:
        return [f"z_score_{i}" for i in range(self.n_classes)]

    def columns(self, scenario: str) -> list[str]:
        """Feature column names of a scenario (``full`` and ``tfidf`` add a TF-IDF vector separately)."""
        base = self.numeric_names() + self.dummy_names()
        if scenario == "base":
            return base
        if scenario in ("scores", "full"):
            return base + list(TEXT_STATS) + self.score_names()
        if scenario == "tfidf":
            return []
        raise ValueError(f"unknown scenario {scenario}")

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The feature table of ``df``: key, target (null when unlabelled or unknown), text, features and ``keep``."""
        s = self.spec
        codes = df.sparkSession.createDataFrame(list(zip(self.labels, range(self.n_classes))),
                                                f"`{s.label}` string, target int")
        df = L.attach_codes(df, codes, s.label)
        df = cleaning.clean_text(df, s.key, s.text, s.stop, s.lemmas, out="texto_limpio")
        toks = s.tokens(df)
        scores = self.raw_scores(toks)
        z = []
        for i in range(self.n_classes):
            sd = self.stds[i]
            col = (F.col(f"score_{i}") - F.lit(self.means[i])) / F.lit(sd) if sd > 0 else F.lit(0.0)
            z.append(col.cast("double").alias(f"z_score_{i}"))
        out = df.select(
            s.key, s.label, "target", *keep, s.text, "texto_limpio",
            *[F.col(c).cast("double").alias(c) for c in s.numeric],
            *E.dummy_columns(self.categories),
            T.char_count(s.text).alias(TEXT_STATS[0]), T.word_count(s.text).alias(TEXT_STATS[1]),
            T.char_count("texto_limpio").alias(TEXT_STATS[2]), T.word_count("texto_limpio").alias(TEXT_STATS[3]),
        )
        return out.join(scores.select(s.key, *z), s.key, "left")

    def assembler(self, scenario: str, out: str = "features") -> VectorAssembler:
        return VectorAssembler(inputCols=self.columns(scenario), outputCol=out, handleInvalid="keep")

    def save(self, path: str) -> None:
        """Write all that scoring needs under ``path``: columns, codes, categories, scaling, lexicon, stop words and lemmas."""
        spark, s = self.lexicon.sparkSession, self.spec
        meta = {"labels": self.labels, "categories": self.categories, "means": self.means, "stds": self.stds,
                "key": s.key, "text": s.text, "label": s.label, "coded": s.coded, "numeric": s.numeric}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(
            os.path.join(path, "meta"))
        self.lexicon.write.mode("errorifexists").parquet(os.path.join(path, "lexicon"))
        s.stop.table.write.mode("errorifexists").parquet(os.path.join(path, "stopwords"))
        if s.lemmas is not None:
            s.lemmas.table.write.mode("errorifexists").parquet(os.path.join(path, "lemmas"))

    @staticmethod
    def load(spark: SparkSession, path: str, with_lemmas: bool = True) -> "OrderFeaturesModel":
        """The model stored under ``path``; it needs no other table."""
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
        stop = StopWords(spark.read.parquet(os.path.join(path, "stopwords")), "_stop")
        lemmas = Lemmas(spark.read.parquet(os.path.join(path, "lemmas")), "_form", "_lemma") if with_lemmas else None
        spec = OrderFeatures(meta["key"], meta["text"], meta["label"], meta["coded"], meta["numeric"], stop, lemmas)
        lexicon = spark.read.parquet(os.path.join(path, "lexicon"))
        return OrderFeaturesModel(spec, meta["labels"], meta["categories"], lexicon, meta["means"], meta["stds"])
