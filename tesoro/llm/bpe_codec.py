"""Byte-pair encoding of texts with a ready vocabulary, and decoding.

A word's encoding ends, at each prefix, in exactly one token: the one that is a suffix of the prefix and may follow
the last token of what stands before it. So the distinct words of a batch are walked as a trie, depth first, with
the last token of every prefix kept; prefixes that words share are worked out once, and a word's tokens are
read backwards from its end. Two tokens may stand side by side if no merge would have joined parts of them first.

Texts are processed whole, in Arrow batches; each Python worker keeps the words it has met, up to a set number.
Null and blank texts have no tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tesoro.llm.word_arrays import some_at_a_time

WORD_END = "</w>"
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
RARE = re.compile("[^\x00-\u024f\u2010-\u2027\u20ac]")
KEPT_WORDS = 800_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where printable, else from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def tails(tokens: dict[str, int]) -> dict[str, int]:
    """Every string that ends a token: the token's id if it is one itself, else -1."""
    return {t[i:]: -1 for t in tokens for i in range(len(t))} | tokens


class Codec:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: t for t, i in (vocab | self.special).items()}
        self.bytes = dict(enumerate(byte_characters()))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its two parts and the rank of their merge
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self.rank[a, b] = rank
            self.parts[vocab[left + right]] = (a, b, rank)
        self.beside: dict[tuple[int, int], bool] = {}
        made = sorted(self.parts, key=lambda t: self.parts[t][2])
        usable = {i for i in vocab.values() if i not in self.parts}
        for t in made:  # a token whose parts would have merged otherwise never occurs
            a, b, _ = self.parts[t]
            if a in usable and b in usable and not self._joined_first(a, b, apart=True):
                usable.add(t)
        self.inner = {t: i for t, i in vocab.items() if i in usable and not t.endswith(WORD_END)}
        self.final = {t[: -len(WORD_END)]: i for t, i in vocab.items() if i in usable and t.endswith(WORD_END)}
        self.inner_tails, self.final_tails = tails(self.inner), tails(self.final)
        self.size = {i: len(t) for t, i in self.inner.items()}
        self.words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of ``token`` while it is built, each with the rank of the merge that uses it up."""
        out, until = [(token, float("inf"))], 0.0
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def _joined_first(self, a: int, b: int, apart: bool = False) -> bool:
        """Whether a merge joins an end of ``a`` with a start of ``b`` before both are complete; ``apart``: other than the whole two."""
        starts = self._edge(b, 0)
        for x, x_until in self._edge(a, 1):
            for y, y_until in starts:
                rank = self.rank.get((x, y))
                # of equal merges, the one further left comes first
                if rank is not None and rank < x_until and rank <= y_until and not (apart and x == a and y == b):
                    return True
        return False

    def fits(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow token ``a`` within a word."""
        found = self.beside.get((a, b))
        if found is None:
            if len(self.beside) > 2_000_000:
                self.beside.clear()
            found = self.beside[a, b] = not self._joined_first(a, b)
        return found

    def _last(self, word: str, end: int, last: list[int], tails: dict[str, int]) -> int:
        """The last token of ``word[:end]``, from the last tokens of its shorter prefixes."""
        found, start = [], end - 1
        while start >= 0 and (token := tails.get(word[start:end])) is not None:
            if token >= 0:
                found.append((start, token))
            start -= 1
        for start, token in reversed(found):
            if start == 0 or self.fits(last[start], token):
                return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words in the order of a depth-first walk of their trie; ``self.words`` gets their packed ids."""
        before, last = "", [0]
        for word in sorted((("".join(map(self.bytes.__getitem__, w.encode())), w) for w in words)):
            shape, original = word
            shared = len(os.path.commonprefix((before, shape[:-1])))
            del last[shared + 1:]
            for end in range(shared + 1, len(shape)):
                last.append(self._last(shape, end, last, self.inner_tails))
            token = self._last(shape, len(shape), last, self.final_tails)
            ids, at = [token], len(shape) - len(self.strings[token]) + len(WORD_END)
            while at:
                ids.append(last[at])
                at -= self.size[last[at]]
            self.words[original] = np.array(ids[::-1], "<u4").tobytes()
            before = shape[:-1]

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are encoded on their own."""
        if text.isascii():
            return ASCII_PIECES.findall(text.lower())
        if RARE.search(text):  # which characters are letters depends on the library's Unicode version
            plain = self.library.normalizer.normalize_str(text)
            return [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]
        return PIECES.findall(unicodedata.normalize("NFC", text).lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        parts: list[list[str]] = []
        for text in texts:
            if self.special_pattern and self.special_pattern.search(text):
                parts.append([p for i, x in enumerate(self.special_pattern.split(text)) for p in ([x] if i % 2 else self.split(x))])
            else:
                parts.append(self.split(text))
        for content, token in self.special.items():
            self.words[content] = np.array([token], "<u4").tobytes()
        self.encode_words(set().union(*parts) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings of packed ids, joined by spaces, as this kind of tokenizer without a decoder gives them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, read once in each Python process."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed little-endian unsigned 32-bit integers) and ``decoded`` for every row of ``docs``.

    ``tokenizer`` is the path of the vocabulary file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for start, texts in some_at_a_time(batch.column("text"), 4_000_000):
                ids = own.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    rows = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary, decoded string")
