"""Toxicity scores of texts by a small recurrent network, trained and applied in NumPy.

Each word enters as the sum of its own vector and those of its three-byte pieces, so unseen forms of a known stem are
recognised; only words common to several training texts have a vector of their own. A gated recurrent layer reads a window of words in both directions, attention weighs its states, and
the weighted sum gives the window's score. Windows overlap by half and cover the whole text; a text is as toxic as
its worst window. Training follows the same rule: only a text's worst window is corrected.

Texts without words score as one empty window. Without labels of both kinds no network is fitted, and every score
is the share of toxic labels, 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.word_arrays import WordArrays, byte_table, some_at_a_time

#: Words are runs of letters and non-ASCII characters.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


@dataclass(frozen=True)
class Settings:
    """Sizes of the network and of its training."""

    window: int = 32
    width: int = 16
    state: int = 8
    min_texts: int = 3
    piece_vectors: int = 1 << 13
    steps: int = 150
    batch: int = 48
    rate: float = 0.01
    clean_windows: int = 4
    dropped: float = 0.2
    decay: float = 1e-3
    start: float = 0.5
    seed: int = 3


@dataclass
class Inputs:
    """The distinct words of some texts with their pieces, and each text's windows as rows of word numbers (-1: none)."""

    word: np.ndarray
    piece: np.ndarray
    piece_start: np.ndarray
    windows: np.ndarray
    first: np.ndarray = field(repr=False)

    @classmethod
    def of(cls, texts: Sequence[str | None], by: Settings, known: np.ndarray) -> Inputs:
        """``known``: the sorted hashes of the words with a vector of their own; number 0 is for all others."""
        words = WordArrays.of(texts, LETTERS)
        hashes, at, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
        text = words.text.astype(np.uint32)
        pieces = text[:-2] * np.uint32(0x9E3779B1) + text[1:-1] * np.uint32(0x85EBCA77) + text[2:] * np.uint32(0xC2B2AE3D)
        pieces = (pieces ^ (pieces >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - by.piece_vectors.bit_length() + 1)
        size = words.end[at] - words.start[at]
        start = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(start[-1]) + np.repeat(words.start[at] - 1 - start[:-1], size)  # from the blank before a word on

        counts = np.diff(words.first)
        step = by.window // 2
        many = np.maximum(1, -(-(counts - step) // step))
        first = np.concatenate(([0], np.cumsum(many)))
        nth = np.arange(first[-1]) - np.repeat(first[:-1], many)
        begin = np.minimum(nth * step, np.repeat(np.maximum(0, counts - by.window), many))
        inside = begin[:, None] + np.arange(by.window)
        rows = inside + np.repeat(words.first[:-1], many)[:, None]
        windows = np.where(inside < np.repeat(counts, many)[:, None], np.append(number, -1)[np.minimum(rows, len(number))], -1)
        word = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return cls(np.where(known[word] == hashes, word + 1, 0), pieces[place].astype(np.int64), start, windows, first)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """Two gated recurrent layers, one for each direction, under attention."""

    def __init__(self, by: Settings, known: np.ndarray) -> None:
        self.by, self.known = by, known
        rng = np.random.default_rng(by.seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        d, h = by.width, by.state
        self.p = {"words": normal(len(known) + 1, d, scale=0.1), "pieces": normal(by.piece_vectors, d, scale=0.3),
                  "inputs": normal(2, d, 3 * h, scale=d ** -0.5), "bias": np.zeros((2, 1, 3 * h), np.float32),
                  "states": normal(2, h, 3 * h, scale=h ** -0.5), "attention": normal(2 * h, scale=0.3),
                  "output": normal(2 * h, scale=0.3), "offset": np.full(1, -1, np.float32)}

    def read(self, texts: Sequence[str | None]) -> Inputs:
        return Inputs.of(texts, self.by, self.known)

    def vectors(self, x: Inputs) -> np.ndarray:
        """A vector for each distinct word, and zeros last for places without one."""
        out = self.p["words"][x.word]
        if len(x.word):
            out = out + np.add.reduceat(self.p["pieces"][x.piece], x.piece_start[:-1])
        return np.vstack((out, np.zeros((1, self.by.width), np.float32)))

    def forward(self, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The score of each window before the last squashing. ``gates``: what each word adds to the gates, by direction."""
        h, length = self.by.state, windows.shape[1]
        state = np.zeros((2, len(windows), h), np.float32)
        order = np.ascontiguousarray(windows.T)
        states = np.empty((length, len(windows), 2 * h), np.float32)
        recurrent = self.p["states"]
        for t in range(length):
            given = np.stack((gates[0][order[t]], gates[1][order[length - 1 - t]]))
            carried = state @ recurrent
            zr = sigmoid(given[..., :2 * h] + carried[..., :2 * h])
            z, r, c = zr[..., :h], zr[..., h:], carried[..., 2 * h:]
            new = np.tanh(given[..., 2 * h:] + r * c)
            before, state = state, new + z * (state - new)
            states[t, :, :h], states[length - 1 - t, :, h:] = state[0], state[1]
            if trace is not None:
                trace.append((before, z, r, c, new))
        weights = states @ self.p["attention"]
        weights = np.where(order >= 0, weights, -30)
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        if trace is not None:
            trace.append((states, weights, pooled))
        return pooled @ self.p["output"] + self.p["offset"]

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.p["inputs"] + self.p["bias"]

    def score(self, texts: Sequence[str | None], rows: int = 2048) -> np.ndarray:
        """The probability that each text is toxic: that of its worst window."""
        x = self.read(texts)
        gates = self.gates(self.vectors(x))
        parts = [self.forward(gates, x.windows[i:i + rows]) for i in range(0, len(x.windows), rows)]
        return sigmoid(np.maximum.reduceat(np.concatenate(parts), x.first[:-1])) if len(texts) else np.zeros(0, np.float32)

    def gradients(self, x: Inputs, windows: np.ndarray, error) -> dict[str, np.ndarray]:
        """Gradients of the loss by backpropagation through time; ``error`` gives the loss's slope for the windows' scores."""
        h, p, trace = self.by.state, self.p, []
        vectors = self.vectors(x)
        gates = self.gates(vectors)
        slope = error(self.forward(gates, windows, trace)).astype(np.float32)
        states, weights, pooled = trace.pop()
        g = {"offset": np.array([slope.sum()]), "output": slope @ pooled}
        d_pooled = slope[:, None] * p["output"]
        d_states = weights[..., None] * d_pooled
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_weight = weights * (d_weight - (weights * d_weight).sum(0))
        g["attention"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = d_states + d_weight[..., None] * p["attention"]
        length = windows.shape[1]
        d_gates = np.zeros_like(gates)
        g["states"] = np.zeros_like(p["states"])
        d = np.zeros((2, len(windows), h), np.float32)
        for t in reversed(range(length)):
            before, z, r, c, new = trace[t]
            d = d + np.stack((d_states[t, :, :h], d_states[length - 1 - t, :, h:]))
            d_new = d * (1 - z) * (1 - new * new)
            d_carried = np.concatenate((d * (before - new) * z * (1 - z), d_new * c * r * (1 - r), d_new * r), -1)
            d_given = np.concatenate((d_carried[..., :2 * h], d_new), -1)
            g["states"] += before.transpose(0, 2, 1) @ d_carried
            d = d * z + d_carried @ p["states"].transpose(0, 2, 1)
            np.add.at(d_gates[0], windows[:, t], d_given[0])
            np.add.at(d_gates[1], windows[:, length - 1 - t], d_given[1])
        g["inputs"] = vectors.T @ d_gates
        g["bias"] = d_gates.sum(1, keepdims=True)
        d_vectors = (d_gates @ p["inputs"].transpose(0, 2, 1)).sum(0)[:-1]
        g["words"], g["pieces"] = np.zeros_like(p["words"]), np.zeros_like(p["pieces"])
        np.add.at(g["words"], x.word, d_vectors)
        np.add.at(g["pieces"], x.piece, np.repeat(d_vectors, np.diff(x.piece_start), axis=0))
        return g


def common_words(texts: Sequence[str], min_texts: int) -> np.ndarray:
    """Sorted hashes of the words found in at least ``min_texts`` texts, and of one that no text has."""
    words = WordArrays.of(texts, LETTERS)
    each = np.split(words.hashes(), words.first[1:-1])
    found, times = np.unique(np.concatenate([np.unique(h) for h in each]), return_counts=True)
    return np.append(found[times >= min_texts], np.uint64((1 << 64) - 1))


def evidence(number: np.ndarray, owner: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` vectors, by how many standard errors the share of toxic texts with it exceeds that of clean ones."""
    seen = np.unique(owner.astype(np.int64) * size + number)
    toxic = labels[seen // size] == 1
    a, b = (np.bincount(seen[kind] % size, minlength=size) for kind in (toxic, ~toxic))
    n, m = labels.sum(), len(labels) - labels.sum()
    share = (a + b + 0.5) / (n + m + 1)
    return ((a / n - b / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))).astype(np.float32)


def head_start(net: Network, texts: Sequence[str], labels: np.ndarray) -> None:
    """Let one number of each word's and piece's vector start as the evidence for it, so that few labels are enough."""
    x = net.read(texts)
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(x.first)), x.windows.shape[1])
    word = x.windows.ravel()
    text, word = text[word >= 0], word[word >= 0]
    net.p["words"][:, 0] += net.by.start * evidence(x.word[word], text, labels, len(net.known) + 1)
    size = np.diff(x.piece_start)
    pairs = np.unique(text.astype(np.int64) * len(size) + word)
    text, word = pairs // len(size), pairs % len(size)
    place = np.repeat(x.piece_start[word] - np.concatenate(([0], np.cumsum(size[word])[:-1])), size[word]) + np.arange(size[word].sum())
    net.p["pieces"][:, 1] += net.by.start * evidence(x.piece[place], np.repeat(text, size[word]), labels, net.by.piece_vectors)


def train(texts: Sequence[str], labels: np.ndarray, by: Settings = Settings()) -> Network:
    """A network fitted with Adam on texts labelled 0 or 1, as many of either kind in each step."""
    net, rng = Network(by, common_words(texts, by.min_texts)), np.random.default_rng(by.seed + 1)
    head_start(net, texts, labels)
    kinds = [np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)]
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    for step in range(1, by.steps + 1):
        chosen = np.concatenate([rng.choice(k, by.batch // 2) for k in kinds])
        x = net.read([texts[i] for i in chosen])
        scores = net.forward(net.gates(net.vectors(x)), x.windows)
        # a toxic text has one toxic window at least, a clean one has none
        worst = [a + np.argsort(-scores[a:b])[:1 if labels[i] else by.clean_windows] for i, a, b in zip(chosen, x.first, x.first[1:])]
        marks = np.repeat(labels[chosen], [len(w) for w in worst])
        windows = x.windows[np.concatenate(worst)]
        windows = np.where(rng.random(windows.shape) < by.dropped, -1, windows)
        g = net.gradients(x, windows, lambda s: (sigmoid(s) - marks) / len(chosen))
        rate = by.rate * min(1.0, 2 * (1 - step / (by.steps + 1)))
        for k, v in g.items():
            v = v + by.decay * net.p[k]
            mean[k] += 0.1 * (v - mean[k])
            square[k] += 0.01 * (v * v - square[k])
            net.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def some_pieces(text: Column, key: Column, max_chars: int, piece: int = 500) -> Column:
    """``text`` as it is up to ``max_chars`` characters; of a longer one, as many pieces as fit, chosen by a hash of ``key`` and their number."""
    last = F.floor((F.char_length(text) - 1) / piece).cast("int")
    ranked = F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(key, i), i.alias("i"))))
    chosen = F.slice(ranked, 1, max_chars // piece)
    return F.when(F.char_length(text) <= max_chars, text).otherwise(
        F.array_join(F.transform(chosen, lambda x: F.substring(text, x["i"] * piece + 1, F.lit(piece))), " "))


def labelled_sample(docs: DataFrame, labels: DataFrame, may_learn: Column, per_label: int, max_chars: int) -> tuple[list[str], np.ndarray]:
    """Up to ``per_label`` texts of either label in the order of a hash of their ids, each by ``max_chars`` characters at most."""
    own = labels.where(may_learn & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    known = docs.where(F.col("text").isNotNull())
    texts, marks = [], []
    for label in (0, 1):
        # twice as many ids as texts, as some texts may be missing
        ids = own.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(2 * per_label)
        rows = known.join(F.broadcast(ids), F.col("doc_id") == F.col("labelled_id")).select(
            "doc_id", some_pieces(F.col("text"), F.col("doc_id"), max_chars).alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        texts += [r.text for r in rows.select("text").collect()]
        marks += [label] * (len(texts) - len(marks))
    return texts, np.array(marks, np.float32)


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, may_learn: Column,
                   per_label: int = 1000, max_chars: int = 3000, by: Settings = Settings()) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``.

    The network learns from ``labels`` (``doc_id, toxic``) where ``may_learn`` holds, by a sample bounded as in ``labelled_sample``.
    """
    texts, marks = labelled_sample(docs, labels, may_learn, per_label, max_chars)
    share = float(marks.mean()) if len(marks) else 0.0
    rows = docs.select("doc_id", F.col("text").cast("string"))
    if share in (0.0, 1.0):
        return rows.select("doc_id", F.lit(share).alias("score"))
    fitted = spark.sparkContext.broadcast(train(texts, marks, by))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, some in some_at_a_time(batch.column("text"), 1_000_000):
                scores = fitted.value.score(some).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(some)), pa.array(scores)], names=["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")
