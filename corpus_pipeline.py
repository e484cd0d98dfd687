"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept and returns them in the same columns, but for the last,
which returns parts of sequences. Between line dedup and near duplicates, a further column has the lines that only one
document still holds, so that they outlast it. Each result is written to the shared folder and read again, so a lost machine or
a failed stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tesoro.llm import line_dedup, near_duplicates, packing, quality_rules, secret_scan
from tesoro.session import run_dir
from tesoro.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that break a rule, and documents that are short, repetitive or lose too much."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents have, but in one of them."""
    return line_dedup.without_shared_lines(spark, docs, with_last=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest document of each group of near duplicates, and of the others the shared lines that only they still hold.

    The last column has those lines. Shared lines stay in the newest document that has them, so that most of them are in the one that is kept.
    """
    return near_duplicates.keep_one_of_each(spark, docs, largest=True, remainder=docs.columns[-1])


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, share_sources=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed sequences."""
    path = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
