"""Finding license notices by diagonal voting.

Templates (short phrases and whole notices) and texts are cut into rolling two-word hashes. Joining the hashes gives
pairs of a place in a text and a place in a template; pairs of one occurrence share the difference of both, their
diagonal. Votes are counted per document, template and diagonal. A phrase is found where one diagonal holds all its
hashes. A notice may have words added or left out, so its neighbouring diagonals are merged before its share of
votes is compared with a threshold. Added words may change the license: the words between the first and the last vote are
searched for restrictions, which then become part of the label, as in ``cc-by-nc-nd``.

Null texts have no words; rows that share an id count as one document. Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.common import bind, whole_text

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words to look for, the label they give, and whether all of them must stand together."""

    label: str
    words: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)
#: Usual notices of well-known licenses.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)

#: What a restriction adds to the label, by its word or two words.
RESTRICTIONS = {
    "noncommercial": "nc", "non commercial": "nc", "noderivatives": "nd", "no derivatives": "nd", "noderivs": "nd", "no derivs": "nd",
    "noderivative": "nd", "no derivative": "nd", "sharealike": "sa", "share alike": "sa",
}
MAY_RESTRICT = r"(?i)commercial|deriv|alike"


def license_words(text: Column) -> Column:
    """The words of a text; no empty ones."""
    return F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != "")


def pair_hashes(words: Column) -> Column:
    """A hash for each two neighbouring words."""
    return bind(words, lambda w: F.when(F.size(w) < 2, F.array().cast("array<bigint>")).otherwise(
        F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.xxhash64(a, b))))


def template_places(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each rolling hash of each template: a table as small as the list of templates.

    ``bit`` marks the place in a 64-bit set, so that votes are counted once per place; templates have up to 64 words.
    """
    rows = [(i, t.label, t.exact, t.words) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, words string")
    hashes = table.select("template", "label", "exact", pair_hashes(license_words(F.col("words"))).alias("hashes"))
    places = hashes.select("template", "label", "exact", F.size("hashes").alias("needed"), F.posexplode("hashes").alias("place", "hash"))
    return places.withColumn("bit", F.expr("shiftleft(1L, place)"))


def restrictions(docs: DataFrame) -> DataFrame:
    """``marked_id, marks``: place and label part of each restricting word, for the few documents that have any."""
    def marks(words: Column) -> Column:
        part = F.create_map(*[F.lit(x) for pair in RESTRICTIONS.items() for x in pair])
        at = F.transform(words, lambda w, i: F.struct(i.alias("pos"), F.coalesce(part[w], part[F.concat_ws(" ", w, F.get(words, i + 1))]).alias("mark")))
        return F.filter(at, lambda x: x["mark"].isNotNull())

    found = docs.where(F.col("text").rlike(MAY_RESTRICT)).select(F.col("doc_id").alias("marked_id"), bind(license_words(whole_text()), marks).alias("marks"))
    return found.where(F.size("marks") > 0).groupBy("marked_id").agg(F.flatten(F.collect_list("marks")).alias("marks"))


def find_notices(spark: SparkSession, docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
                 min_share: float = 0.75, max_shift: int = 2) -> DataFrame:
    """``doc_id, template, label, exact, start, share``: every occurrence of a template, by its first word."""
    places = F.broadcast(template_places(spark, templates))  # bounded by the list of templates
    grams = docs.select("doc_id", F.posexplode(pair_hashes(license_words(whole_text()))).alias("pos", "hash"))
    at = F.col("pos") - F.col("place")
    votes = (grams.join(places, "hash").groupBy("doc_id", "template", "label", "exact", "needed", at.alias("diagonal"))
             .agg(F.bit_or("bit").alias("seen"), F.min("pos").alias("start"), F.max("pos").alias("last")))
    phrases = votes.where((F.col("exact")) & (F.bit_count("seen") == F.col("needed")))

    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > max_shift, F.lit(True))
    merged = (votes.where(~F.col("exact")).withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
              .groupBy("doc_id", "template", "label", "exact", "needed", "run").agg(F.bit_or("seen").alias("seen"), F.min("start").alias("start"), F.max("last").alias("last"))
              .where(F.bit_count("seen") / F.col("needed") >= min_share))
    within = F.filter("marks", lambda x: x["pos"].between(F.col("start"), F.col("last") + 1))
    added = F.sort_array(F.array_distinct(F.transform(within, lambda x: x["mark"])))
    merged = (merged.join(restrictions(docs), F.col("doc_id").eqNullSafe(F.col("marked_id")), "left")
              .withColumn("label", F.concat_ws("-", "label", added)))
    columns = ["doc_id", "template", "label", "exact", "start", (F.bit_count("seen") / F.col("needed")).alias("share")]
    return phrases.select(*columns).unionByName(merged.select(*columns))
