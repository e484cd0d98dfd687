"""The corpus jobs over a folder of tables: each applies one operator to all of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm import (bpe_codec, filter_audit, fingerprints, language_id, license_scan, line_dedup, near_duplicates, packing, quality_rules, secret_scan,
                        sharding, toxicity)
from tesoro.llm.common import whole_text
from tesoro.sources.tables import read_table

SHARD_BYTES = 4 << 20
WORD_VOCABULARY = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' ids and whole texts."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in each document, with counts and a digest of the spans found by pattern."""
    found = secret_scan.scan_secrets(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    fixed = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_KINDS))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        _digest(secret_scan.span_text(fixed)).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labels of about four fifths of them."""
    def fold(name: str) -> Column:
        return F.crc32(F.col(name).cast("string")) % 5

    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scores = toxicity.score_toxicity(spark, docs, labels, fold("doc_id") != 0)
    return scores.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(spark, documents(spark, data_dir), near_duplicates.Similarity(shingle=4))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they, and the next document's, are."""
    x = fingerprints.compare_with_next(spark, documents(spark, data_dir))
    own, edited, following = F.col("own"), F.col("edited"), F.col("following")
    return x.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"), _digest(F.col("edited_text")).alias("edited_sha256"),
                    fingerprints.fingerprint_text(own).alias("fingerprint"), fingerprints.fingerprint_text(edited).alias("edited_fingerprint"),
                    fingerprints.likeness(own, edited).alias("near_edited"), fingerprints.likeness(own, following).alias("near_next"),
                    fingerprints.containment(own, following).alias("contained_next"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge_documents(documents(spark, data_dir)).drop("clean_text")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them; the vocabulary lies in ``TOKENIZER_DIR``."""
    tokens = bpe_codec.encode_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         _digest(F.col("decoded")).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as parts of training sequences of 2,048 words."""
    return packing.pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"), share_sources=True)


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of lines, those dropped because others have them too, and a digest of what stays."""
    out = line_dedup.drop_shared_lines(spark, documents(spark, data_dir))
    return out.select("row.doc_id", "n_lines", "n_dropped", _digest(F.col("kept_text")).alias("kept_sha256"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of license phrases in each document, and the labels of all notices found."""
    docs = documents(spark, data_dir)
    label = F.when(F.col("exact"), F.col("label"))
    found = license_scan.find_notices(spark, docs).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.count(label).alias("n_base"), F.min(F.when(F.col("exact"), F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("bigint").alias("last_word"), F.array_join(F.sort_array(F.collect_set(label)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    sizes = docs.select("doc_id", F.size(license_scan.license_words(whole_text())).cast("bigint").alias("n_words"))
    zero, none = F.lit(0).cast("bigint"), F.lit("")
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", zero).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document; no shard has more than ``SHARD_BYTES`` of text unless it is a single document."""
    return sharding.assign_shards(spark, documents(spark, data_dir), SHARD_BYTES)


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of the filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return filter_audit.audit_filters(spark, docs, read_table(spark, data_dir, "labels"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from about two thirds of those whose language is known."""
    def held_out(name: str = "doc_id") -> Column:
        return F.coalesce(F.crc32(F.col(name).cast("string")) % 3 == 1, F.lit(False))

    found = language_id.identify_languages(spark, read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
