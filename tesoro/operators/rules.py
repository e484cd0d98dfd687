"""Rules from words to labels: small sets of words that all but decide a row's label.

Sets grow by one word at a time. A set can only lead to a rule for a label while enough rows of that label hold it, and
once it is a rule itself, no larger set with its words is wanted for that label. So a set that is open for no label is dropped, and a
larger one is only looked at where two sets that make it up are open for the same label. Rows that hold a set are counted for each label
before the shuffle; no label's or word's rows are ever gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "array<string>"


def smaller_sets(sets: DataFrame, label: str) -> DataFrame:
    """``words, label, part``: each of the sets that lack one of the words."""
    return sets.select("words", label, F.explode(F.transform("words", lambda w: F.array_except("words", F.array(w)))).alias("part"))


def find_rules(spark: SparkSession, rows: DataFrame, key: str, label: str, words: str, path: str, min_share: float = 0.001, min_confidence: float = 0.9,
               max_words: int = 3) -> DataFrame:
    """``words`` (array), ``label``, ``n_rows, n_label, confidence`` of each set of up to ``max_words`` words that decides a label.

    ``n_rows`` rows hold all its words, at least ``min_share`` of all rows, and ``min_confidence`` of them have the label. Sets with a smaller rule
    for the same label inside are left out. ``rows`` has unique keys, no null label, and distinct words in each row. Steps are written
    under ``path``, a new folder.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    total = rows.count()
    held = rows.select(key, label, F.explode(words).alias("last")).select(key, label, F.array().cast(WORDS).alias("first"), "last")
    rules, is_open = [], None
    for size in range(1, max_words + 1):
        counts = held.groupBy("first", "last", label).agg(F.count("*").alias("n_label"))
        per_set = counts.groupBy("first", "last").agg(F.sum("n_label").alias("n_rows"), F.collect_list(F.struct(label, "n_label")).alias("labels"))
        frequent = per_set.where(F.col("n_rows") / F.lit(total) >= min_share).select("first", "last", "n_rows", F.explode("labels").alias("x"))
        sets = stored(frequent.select(F.concat("first", F.array("last")).alias("words"), f"x.{label}", "n_rows", "x.n_label",
                                      (F.col("x.n_label") / F.col("n_rows")).alias("confidence")), f"sets-{size}")
        if is_open is not None:  # every smaller set must be open for the label too
            parts = smaller_sets(sets, label).join(is_open.withColumnRenamed("words", "part"), ["part", label])
            sets = sets.join(parts.groupBy("words", label).count().where(F.col("count") == size).drop("count"), ["words", label])
        rules.append(sets.where(F.col("confidence") >= min_confidence))
        if size == max_words:
            break
        # a little below the exact bound, so that rounding closes no set
        is_open = stored(sets.where((F.col("confidence") < min_confidence) & (F.col("n_label") / F.lit(total) >= min_share * min_confidence * (1 - 1e-9))).select("words", label), f"open-{size}")
        labels = is_open.groupBy("words").agg(F.collect_set(label).alias("labels")).select(
            F.slice("words", 1, size - 1).alias("first"), F.element_at("words", -1).alias("last"), "labels")
        lasts = held.join(labels, ["first", "last"]).groupBy(key, label, "first").agg(F.sort_array(F.collect_list(F.struct("last", "labels"))).alias("lasts"))
        pairs = F.transform("lasts", lambda x, i: F.transform(
            F.filter(F.slice("lasts", i + 2, F.size("lasts")), lambda y: F.arrays_overlap(x["labels"], y["labels"])), lambda y: F.struct(x["last"].alias("x"), y["last"].alias("y"))))
        held = lasts.select(key, label, "first", F.explode(F.flatten(pairs)).alias("pair")).select(
            key, label, F.concat("first", F.array("pair.x")).alias("first"), F.col("pair.y").alias("last"))
    return reduce(DataFrame.unionByName, rules).select("words", label, "n_rows", "n_label", "confidence")
