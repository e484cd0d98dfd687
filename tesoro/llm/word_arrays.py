"""Many texts as flat NumPy arrays: where their words lie, and a 64-bit hash of each word, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Bits for a text's number where hashes of many texts are sorted at once; hashes keep the others.
OWNER_BITS = 12


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(spaces: bytes) -> np.ndarray:
    """Each byte with A-Z in lower case and all of ``spaces`` as a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(spaces, np.uint8)] = 32
    return table


@dataclass
class WordArrays:
    """``text`` holds all bytes; word i is ``text[start[i]:end[i]]``; text d has the words ``first[d]`` to ``first[d + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None], table: np.ndarray) -> WordArrays:
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        text = table[np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)]
        inside = text != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        bounds = np.cumsum([1, *(len(p) + 1 for p in parts)])
        return cls(text, edges[::2], edges[1::2], np.searchsorted(edges[::2], bounds))

    def hashes(self) -> np.ndarray:
        """A hash of each word: a polynomial in its bytes, from running sums over the whole text."""
        steps = np.full(len(self.text), BASE)
        steps[0] = 1
        total = np.cumsum(CODES[self.text] * np.multiply.accumulate(steps), dtype=np.uint64)
        steps[1:] = INVERSE
        back = np.multiply.accumulate(steps)
        return mixed((total[self.end - 1] - total[self.start - 1]) * back[self.start])


def shingle_sets(words: WordArrays, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of runs of ``k`` words of each text, text by text, and where each text's begin.

    A text with fewer words has one run of all of them; one without words has none. Takes under 2**OWNER_BITS texts.
    """
    h, first = words.hashes(), words.first
    sizes = np.diff(first)
    runs = np.zeros(len(h), np.uint64)
    for j in range(k):
        runs[: len(h) - j] += mixed(h[j:] + np.uint64(j + 1)) if len(h) > j else 0
    whole = np.ones(len(h), bool)
    for j in range(1, k):  # runs may not go on into the next text
        whole[np.maximum(first[1:] - j, 0)[sizes >= j]] = False
    for d in np.flatnonzero((sizes > 0) & (sizes < k)):
        own = h[first[d]:first[d + 1]]
        runs[first[d]] = np.sum(mixed(own + np.arange(1, len(own) + 1, dtype=np.uint64)), dtype=np.uint64)
        whole[first[d]] = True
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)[whole]
    bits = np.uint64(OWNER_BITS)
    # one sort for all texts: the text's number in the first bits, the hash in the others
    keys = np.sort((owner << (np.uint64(64) - bits)) | (mixed(runs[whole]) >> bits))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    starts = np.searchsorted(keys, np.arange(len(sizes), dtype=np.uint64) << (np.uint64(64) - bits))
    return keys << bits, np.append(starts, len(keys))


def some_at_a_time(texts: pa.Array, chars: int) -> Iterator[tuple[int, list[str]]]:
    """The texts of an Arrow column, nulls as empty, in runs of about ``chars`` characters, each with the position of its first."""
    start, held, size = 0, [], 0
    for i, value in enumerate(texts):
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= chars or len(held) == (1 << OWNER_BITS) - 1:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
