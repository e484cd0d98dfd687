"""The corpus operators built from Spark functions, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tesoro.llm import fingerprints, license_scan, line_dedup, quality_rules, secret_scan, sharding
from tesoro.llm.common import running_starts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, hash int"


def table(spark, texts):
    """Documents with columns named like some that operators make themselves."""
    ids = texts if isinstance(texts, dict) else dict(enumerate(texts))
    return spark.createDataFrame([(i, t, None, None, None, "own", 1) for i, t in ids.items()], SCHEMA)


ODD = [None, "", "   \n\t", "a", "word " * 3000, PROSE, PROSE, "é日本 😀 " * 40, "x" * 50_000]


@pytest.mark.parametrize("texts", [ODD, []])
def test_odd_and_missing_texts_keep_rows_and_columns(spark, texts):
    docs = table(spark, texts)
    assert secret_scan.scan_secrets(docs).count() == len(texts)
    assert quality_rules.judge_documents(docs).count() == len(texts)
    assert line_dedup.drop_shared_lines(spark, docs).count() == len(texts)
    assert fingerprints.compare_with_next(spark, docs).count() == len(texts)
    assert sharding.assign_shards(spark, docs, 1000).count() == len(texts)
    for out in (secret_scan.mask_secrets(docs), quality_rules.keep_good_documents(docs), line_dedup.without_shared_lines(spark, docs)):
        assert out.columns == docs.columns
        assert all(r.spans == "own" for r in out.collect())
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == dict(enumerate(texts))


def test_secret_spans_and_masking(spark):
    # credentials made up for the test
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"é password: 'hunter22' and {key}.", f"x {digits} y", "secret=token: abcdef", "TOKEN = ab", f"k {'aZ3kP9qLm2Xv8RtYw5Bn7Cd1Fg'} end",
             "an averylongwordwithoutanydigitsinsideit 12345678901234567890", "api_key=" + "a1B2" * 3]
    spans = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.spans] for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert spans[0] == [("assign", 2, texts[0].index("22'") + 2), ("access", texts[0].index(key), texts[0].index(key) + 20)]
    assert spans[1] == [("hex", 2, 34)]
    assert spans[2] == [] and spans[3] == [] and spans[5] == []
    assert spans[4] == [("random_base64", 2, 28)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(table(spark, texts)).collect()}
    assert masked[0] == "é [SECRET]' and [SECRET]." and masked[1] == "x [SECRET] y" and masked[4] == "k [SECRET] end"
    assert masked[2] == texts[2]


def test_overlapping_secrets_are_kept_whole(spark):
    # credentials made up for the test
    upper = "0F1E2D3C4B5A69788796A5B4C3D2E1F0"
    mixed = "aZ3kP9qLm2Xv8RtYw5Bn7C/AKIA" + "Q7W2E8R4T9Y1U5I3" + "/d1FgH6jS0xKvN4"
    both = "0123456789ABCDEF0123-aZ3kP9qLm2Xv8RtYw5Bn7Cd1Fg"  # the first part is random by itself, too
    texts = [f"k {upper}{upper} end", f"k {mixed} end", f"k {both} end"]
    assert [r.text for r in secret_scan.mask_secrets(table(spark, texts)).orderBy("doc_id").collect()] == ["k [SECRET] end"] * 3
    spans = {r.doc_id: [s["kind"] for s in r.spans] for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert spans == {0: ["random_hex"], 1: ["random_base64", "access"], 2: ["random_base64"]}


def test_words_beside_a_secret_do_not_excuse_it(spark):
    # credentials made up for the test
    key = "aZ3kP9qLm2Xv8RtYw5Bn7Cd1Fg"
    secrets = [f"see /examples/config/{key} end", f"k {key}0000{key} end", "k qZtkPwqLmRXvGRtYwSBnJCdKFgHs end"]
    others = [f"k {key}EXAMPLEKEY end", "k getElementByIdAndClassName/HttpRequestBody end", "k OPTIONS_FOR_JUDGING_MY_QUICK_WIZARDS end",
              "k 3f2a9c1e-5b7d-4e80-9a6c-d1f2e3b4a5c6 end"]
    spans = {r.doc_id: [t[s["start"]:s["end"]] for s in r.spans] for r in secret_scan.scan_secrets(table(spark, secrets + others)).collect()
             for t in [(secrets + others)[r.doc_id]]}
    assert len(spans[0]) == 1 and spans[0][0].endswith(key)
    assert spans[1] == [f"{key}0000{key}"] and spans[2] == ["qZtkPwqLmRXvGRtYwSBnJCdKFgHs"]
    assert all(spans[i] == [] for i in range(len(secrets), len(spans)))


def test_long_texts_of_codes_are_scanned(spark):
    # hexadecimal strings made up for the test
    codes, digits = "ab-12-" * 170_000, "0123456789abcdef" * 2
    texts = [codes, codes + "Zq", " ".join([digits] * 5000)]
    spans = {r.doc_id: len(r.spans) for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert spans == {0: 0, 1: 0, 2: 5000}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(table(spark, texts)).collect()}
    assert masked == {0: codes, 1: codes + "Zq", 2: " ".join(["[SECRET]"] * 5000)}


def test_running_starts_over_many_elements(spark):
    got = spark.range(1).select(running_starts(F.expr("transform(sequence(1, 1000), x -> CAST(x AS BIGINT))"), 7).alias("s")).first().s
    assert got == [i * (i + 1) // 2 for i in range(1000)]


def repeated(words):
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    return len({j for v in seen.values() if len(v) > 1 for i in v for j in range(i, i + 8)})


def test_quality_counts_and_verdict(spark):
    texts = [PROSE, f"{PROSE}\n{PROSE}", "a b c d e f g h i a b c d e f g h i " + PROSE, "w " * 30,
             "\n".join([PROSE] + ["home | about | news | shop | help | more"] * 6), PROSE + " #$%", "ONE!! TWO!! " * 20,
             PROSE + "\nClick here for our cookie policy"]
    rows = {r.doc_id: r for r in quality_rules.judge_documents(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = WORD.findall(t)
        lines = [x for x in t.split("\n") if x.strip()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated(words))
    assert [rows[i].kept for i in range(len(texts))] == [True, False, False, False, False, True, False, True]
    assert rows[7].clean_text == PROSE


@pytest.mark.parametrize("frequent", [0, 4, 1000])
def test_shared_lines_stay_in_the_last_document_only(spark, frequent):
    shared = "This Line is Long Enough to count"
    texts = {1: f"{shared}\none", 2: f"two\n  {shared.lower()}\t\n{shared}", 3: f"{shared}", 4: "short\nfour", 5: "short\n", 6: "short"}
    rows = {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_shared_lines(spark, table(spark, texts), frequent=frequent).collect()}
    assert rows == {1: (2, 1, "one"), 2: (3, 2, "two"), 3: (1, 0, shared), 4: (2, 0, "short\nfour"), 5: (2, 0, "short\n"), 6: (1, 0, "short")}


def test_license_phrases_and_notices(spark):
    texts = ["Under CC BY, or cc-by; the GNU General Public License. All rights\nreserved", "general public", "rights reserved all",
             "Licensed under the Apache License, Version 2.0", "Licensed under the old Apache License, Version 2.0", "of the and to the " * 200]
    found = {}
    for r in license_scan.find_notices(spark, table(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add((r.label, r.start if r.exact else None))
    assert {x for x in found[0] if x[1] is not None} == {("cc-by", 1), ("cc-by", 4), ("gpl", 8), ("reserved", 11)}
    assert found[3] == found[4] == {("apache-2.0", None)}
    assert not {1, 2, 5} & found.keys()


@pytest.mark.parametrize("added, label", [
    ("", "cc-by"), ("-NonCommercial", "cc-by-nc"), ("-Non-Commercial", "cc-by-nc"), ("-NoDerivatives", "cc-by-nd"), ("-ShareAlike", "cc-by-sa"),
    ("-NonCommercial-NoDerivatives", "cc-by-nc-nd"), ("-NonCommercial-ShareAlike", "cc-by-nc-sa")])
def test_restrictions_are_part_of_the_license(spark, added, label):
    text = f"No derivatives here. Licensed under a Creative Commons Attribution{added} 4.0 International License. Share alike."
    assert [r.label for r in license_scan.find_notices(spark, table(spark, [text])).collect()] == [label]


def test_edited_copies_use_the_next_document(spark):
    texts = {7: PROSE + " one", 3: "é" * 9, 20: "tiny", 11: PROSE * 30, 12: PROSE * 30}
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(spark, table(spark, texts)).select(
        "*", fingerprints.likeness(F.col("own"), F.col("following")).alias("near")).collect()}
    order = sorted(texts)
    for a, b in zip(order, order[1:] + order[:1]):
        quarter = len(texts[a]) // 4
        assert rows[a].edited_text == texts[a][:len(texts[a]) - quarter] + texts[b][:quarter]
    assert rows[11].own == rows[12].own and rows[11].near == 1.0 and rows[3].near == 0.0


def test_fingerprints_merge_and_show_containment(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(8000)]
    a, b = " ".join(words[:7000]), " ".join(words[3000:4000])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    r = row.select(fingerprints.containment(F.col("a"), F.col("b")).alias("c"), fingerprints.likeness(F.col("a"), F.col("b")).alias("j"),
                   (fingerprints.merge(F.col("a"), F.col("b")) == F.col("a")).alias("same")).first()
    assert r.c == 1.0 and abs(r.j - 1 / 7) < 0.05 and r.same


def test_shards_fit_and_are_written_whole(spark, tmp_path):
    texts = {i: "y" * (i % 90) for i in range(3000)} | {5000: "z" * 4000}
    docs = table(spark, texts)
    copies = spark.createDataFrame([(9000, "c" * 300, None, None, None, None, None)] * 40, SCHEMA)  # rows that no hash can tell apart
    shards = sharding.assign_shards(spark, docs.unionByName(copies), 2000).collect()
    sizes = {}
    for r in shards:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert len(shards) == 3041
    assert all(sum(v) <= 2000 or len(v) == 1 for v in sizes.values())
    names = [s[1:] for s in sizes if "-" not in s]
    assert not any(a != b and b.startswith(a) for a in names for b in names)  # no bucket lies within another
    sharding.write_shards(docs, sharding.assign_shards(spark, docs, 2000), str(tmp_path / "shards"))
    assert {r.doc_id: r.text for r in spark.read.parquet(str(tmp_path / "shards")).collect()} == texts


def test_only_buckets_that_are_too_large_are_split(spark):
    sizes = {i: 50 for i in range(399)} | {1000: 1_000_000}
    shards = {r.shard: r for r in sharding.assign_shards(spark, table(spark, {i: "y" * n for i, n in sizes.items()}), 20_000).collect()}
    assert len(shards) < 30

    # a bucket next to another one that was split from the same is only there because both together were too large
    depth = {name[1:]: r.shard_bytes for name, r in shards.items()}
    for bits, size in depth.items():
        parent = bits[:-1]
        assert not bits or sum(n for other, n in depth.items() if other.startswith(parent)) > 20_000
