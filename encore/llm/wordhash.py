"""Vectorised word and shingle hashes for text columns, used inside Arrow tasks.

A batch of texts is one byte buffer. Word boundaries, word hashes and hashes of
k consecutive words are computed with numpy over that whole buffer, so no
Python object is made per word. Hashes are 64 bits wide and the same in every
task and run; callers that need certainty compare the words themselves.

Texts are handled whole. Buffers are cut into blocks of about ``BLOCK_BYTES``
between texts, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    """One fixed random 64-bit value per byte."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return mix(x)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z is lower-cased first.

    Both rules below only name ASCII characters, so testing the bytes of UTF-8
    text gives the same words as testing its characters.
    """

    is_word: np.ndarray
    values: np.ndarray


def _rule(separators: list[int], lower: bool) -> WordRule:
    is_word = np.ones(256, dtype=bool)
    is_word[separators] = False
    values = _byte_values()
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        is_word[ord("A"):ord("Z") + 1] = is_word[ord("a"):ord("z") + 1]
    return WordRule(is_word, values)


_SPACES = [0x20, *range(0x09, 0x0E)]
#: Runs of anything but ASCII white space, A-Z lower-cased.
SPACED_WORDS = _rule(_SPACES, lower=True)
#: The same, with capitals kept apart.
CASED_WORDS = _rule(_SPACES, lower=False)
#: Runs of ASCII letters, digits and all characters beyond ASCII, A-Z lower-cased.
PLAIN_WORDS = _rule([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)], lower=True)


@dataclass
class Words:
    """The words of a block of texts.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``starts``
    and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    row: int = 0
    _cache: dict = field(default_factory=dict)

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        if "owner" not in self._cache:
            self._cache["owner"] = np.repeat(np.arange(self.texts), self.counts)
        return self._cache["owner"]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between ``starts`` and ``ends``; a whole word gives that word's hash."""
        return mix((self.sums[ends] - self.sums[starts]) * _power_tables(len(self.sums))[1][starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words of one text, and the index of each first word."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            total += self.hashes[k:k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        owner = self.owner()
        at = np.flatnonzero(owner[:n] == owner[width - 1:])
        return mix(total[at] + np.uint64(width)), at


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next block."""
    if not _powers or len(_powers[0]) < size:
        n = max(size, BLOCK_BYTES)
        _powers[:] = []
        for base in (_BASE, _INVERSE):
            p = np.full(n, base, dtype=np.uint64)
            p[0] = 1
            _powers.append(np.multiply.accumulate(p))
    return _powers[0], _powers[1]


def words_of(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Words of the texts that lie between ``offsets`` of the byte buffer ``data``."""
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    inside = rule.is_word[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge[:n] | ~before))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(rule.values[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), sums)


def blocks(texts: pa.Array, rule: WordRule, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of an Arrow string column, block by block; ``row`` is a block's first row.

    NULL counts as a text without words.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        words = words_of(data, offsets[at:to + 1], rule)
        words.row = at
        yield words
        at = to
