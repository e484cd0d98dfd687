"""Near duplicates, the codec, packing and toxicity, against brute force, exact round trips and held-out texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tesoro.llm import bpe_codec, near_duplicates, packing, toxicity
from tesoro.llm.components import components, link_state

SYLLABLES = ["ba", "ko", "ri", "tu", "me", "sa", "lo", "ni", "pe", "dra"]


def prose(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def grouped(texts, k, percent):
    """Component of each text by comparing every two sets."""
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {x: low if r == high else r for x, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = prose(rng, 60)
    texts = {0: None, 1: "", 2: "one two", 3: "ONE two", 4: "one two three"}
    for i in range(10, 130):  # copies with more and more changed words, so that some link only through others
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = prose(rng, 1)[0]
        texts[i] = " ".join(words)
    texts |= {i: " ".join(prose(rng, 40)) for i in range(200, 230)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, root int")
    by = near_duplicates.Similarity(shingle=3, block=16)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(spark, docs, by).collect()}
    want = grouped(texts, 3, 80)
    assert got == want
    left = near_duplicates.keep_one_of_each(spark, docs, by)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, (_, r) in want.items() if r == i}
    assert near_duplicates.near_duplicates(spark, docs.limit(0)).count() == 0


def test_shared_lines_outlast_near_duplicates(spark):
    rng = random.Random(8)
    first, second = (" ".join(prose(rng, 12)) for _ in range(2))
    a, b, c, d = (" ".join(prose(rng, 200)) for _ in range(4))
    texts = {1: f"{a}\n{first}", 2: f"{b}\n{first}", 5: f"{a} more\n{first}",  # the last holder is a copy of an older document
             3: f"{c}\n{second}", 4: f"{d}\n{second}", 6: f"{c} more\n{second}", 7: f"{c} less"}  # and here of a newer one without the line
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, Last_Lines int")
    left = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_shared_lines(spark, docs, ""), "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {2: b, 4: d, 5: texts[5], 6: second, 7: texts[7]}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    roots = {r.node: r.root for r in components(spark, links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100}


def test_links_have_the_same_state_in_any_order(spark):
    links = spark.range(300_000).selectExpr("id + 1 AS v", "id AS u")
    states = {link_state(links.repartition(n, (links.v * n) % 101)) for n in (3, 8, 24)}
    assert len(states) == 1
    assert link_state(links.where("v != 7")) not in states


def test_codec_equals_the_tokenizer_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [None, "", "  ", "It's 2024: don't PANIC!!", "<|endoftext|> and<|startoftext|>", "ΑΣ Straße ǅ ²½ 日本語", "a" * 3000, "hello" * 50]
    texts += ["".join(chr(rng.randrange(32, 0xD7FF)) for _ in range(40)) for _ in range(200)] + [" ".join(prose(rng, 50)) for _ in range(50)]
    library = bpe_codec.codec(path).library
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = bpe_codec.encode_documents(docs, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_packing_keeps_texts_whole_and_conflicts_apart(spark):
    rng = random.Random(9)
    texts = {i: " ".join(prose(rng, rng.choice([0, 3, 20, 45, 130]))) + "\n" for i in range(300)} | {900: "same text here", 901: "Same text here", 902: None}
    source = {i: None if i % 7 == 0 else f"s{i % 9 * (i % 2)}" for i in texts}
    docs = spark.createDataFrame([(i, t, source[i], 1) for i, t in texts.items()], "doc_id bigint, text string, source string, batch int")
    rows = packing.pack_documents(docs, capacity=50, group_chars=6000).orderBy("doc_id", "part").collect()
    whole, sequences = {}, {}
    for r in rows:
        whole[r.doc_id] = whole.get(r.doc_id, "") + r.text
        sequences.setdefault(r.sequence, []).append(r)
    assert whole == {i: t or "" for i, t in texts.items()}
    for parts in sequences.values():
        own = [source[r.doc_id] for r in parts if source[r.doc_id]]
        assert sum(r.n_words for r in parts) <= 50 and len(own) == len(set(own))
        assert not {900, 901} <= {r.doc_id for r in parts}
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_shares_sequences_between_sources(spark):
    rng = random.Random(3)
    texts = {i: " ".join(prose(rng, rng.choice([5, 10, 20, 40]))) for i in range(900)}
    source = {i: "large" if i % 2 else f"s{i % 50}" for i in texts}
    docs = spark.createDataFrame([(i, t, source[i]) for i, t in texts.items()], "doc_id bigint, text string, source string")
    rows = packing.pack_documents(docs, capacity=200, share_sources=True).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(texts.items())
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence, []).append(r)
    for parts in sequences.values():
        assert sum(r.n_words for r in parts) <= 200
        for s in {source[r.doc_id] for r in parts}:
            own = [r.n_words for r in parts if source[r.doc_id] == s]
            share = sum(x == s for x in source.values()) / len(source)
            assert len(own) <= packing.source_slots(share, min(own), 200)
    # half of all documents come from one source, and yet the sequences are nearly full
    assert sum(r.n_words for r in rows) >= 0.9 * 200 * len(sequences)


def test_best_fit_takes_the_tightest_compatible_sequence():
    assert packing.best_fit([6, 5, 4, 4, 1], [1, 2, 1, 4, 8], 10) == [0, 1, 1, 0, 1]


def test_toxicity_gradients_equal_differences():
    by = toxicity.Settings(window=5, width=4, state=3, piece_vectors=64)
    net = toxicity.Network(by, toxicity.common_words(["a bad cat", "a bad dog"], 2))
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x = net.read(["a bad cat sat on the mat now", "hi", ""])
    marks = (np.arange(len(x.windows)) % 2).astype(float)

    def loss():
        s = net.forward(net.gates(net.vectors(x)), x.windows)
        return np.sum(np.logaddexp(0, s) - marks * s)

    for name, g in net.gradients(x, x.windows, lambda s: toxicity.sigmoid(s) - marks).items():
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        net.p[name][at] += 1e-4
        high = loss()
        net.p[name][at] -= 2e-4
        assert abs((high - loss()) / 2e-4 - g[at]) < 1e-4, name
        net.p[name][at] += 1e-4


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):  # rude words made up for the test: a stem with changing ends
        words = prose(rng, rng.randint(20, 120))
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = "vurgh" + rng.choice(SYLLABLES)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, docs, labels, labels.doc_id % 5 != 0).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.5) == bool(mark) for i, _, mark in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    none = toxicity.score_toxicity(spark, docs, labels.limit(0), labels.doc_id >= 0)
    assert {r.score for r in none.collect()} == {0.0}


def test_toxicity_learns_from_long_texts(spark):
    rng = random.Random(12)
    rows = []
    for i in range(120):  # rude words made up for the test
        words = prose(rng, rng.randint(700, 2500))
        if i % 2:
            words = [w if rng.random() > 0.02 else "vurgh" + rng.choice(SYLLABLES) for w in words]
        rows.append((i, " ".join(words), i % 2))
    assert min(len(r[1]) for r in rows) > 3000
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, docs, labels, F.col("doc_id") % 3 != 0, max_chars=3000).collect()}
    held = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 3 == 0]
    assert np.mean(held) > 0.9


def test_whole_pipeline_from_a_folder_of_tables(spark, tmp_path):
    rng = random.Random(21)
    key = "AKIA" + "Q7W2E8R4" * 2  # a credential made up for the test
    texts = {i: ". ".join(" ".join(prose(rng, 12)) for _ in range(8)) + "." for i in range(30)}
    texts |= {40: texts[3], 41: texts[5] + f" {key} end.", 42: None, 43: "", 44: "short"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == (set(range(30)) - {3, 5}) | {40, 41}
    assert not any(key in r.text for r in packed) and any("[SECRET]" in r.text for r in packed if r.doc_id == 41)
