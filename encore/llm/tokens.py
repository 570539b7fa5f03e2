"""Token counts of a byte-pair vocabulary without producing tokens.

A piece of text starts as one symbol per byte. A heap holds the ranks of all
adjacent pairs and a linked list the symbols; the pair of lowest rank is merged
again and again. The number of tokens is the number of bytes less the number of
merges, so no token or identifier is ever built up into a result.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's authors cut text into pieces that are merged on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIMIT = 1024  # tokens that fit a training sequence
_REMEMBERED = 1 << 20  # counts of recent words that a task keeps
_BITS, _PLACE = 20, 40  # widths of a symbol's number and of a place in the text
_SYMBOLS, _PLACES = (1 << _BITS) - 1, (1 << _PLACE) - 1


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, without added special tokens."""

    def __init__(self, merges: tuple[tuple[str, str], ...], special: tuple[str, ...]):
        self.made_of = merges, special
        # Symbols are numbers below 2**_BITS, bytes first. A pair leads to its rank and merged symbol in one number.
        number = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.pairs: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            merged = number.setdefault(left + right, len(number))
            self.pairs[number[left] << _BITS | number[right]] = rank << _BITS | merged
        self.pieces = regex.compile(PIECES)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        # Pieces never reach across a single space between two visible characters, so what lies
        # between such spaces is counted once and remembered.
        self.gap = re.compile(r"(?<=\S) (?=\S)")
        self.seen: dict[str, int] = {}

    def __reduce__(self):
        return _shared_counter, self.made_of  # tasks that follow each other in a worker share what it remembers

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = tuple(tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        return cls(merges, tuple(t["content"] for t in spec["added_tokens"]))

    def merged(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges that its vocabulary allows."""
        symbols = list(piece.encode())
        count = size = len(symbols)
        pair = self.pairs.get
        heap = [found << _PLACE | i for i in range(size - 1)
                if (found := pair(symbols[i] << _BITS | symbols[i + 1])) is not None]
        if not heap:
            return count
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            lowest = heappop(heap)
            i, found = lowest & _PLACES, lowest >> _PLACE
            j = after[i]
            if j == size or symbols[i] < 0 or pair(symbols[i] << _BITS | symbols[j]) != found:
                continue  # one of the two has been merged since
            symbols[i] = symbol = found & _SYMBOLS
            symbols[j] = -1
            after[i] = k = after[j]
            count -= 1
            if k < size:
                before[k] = i
                if (found := pair(symbol << _BITS | symbols[k])) is not None:
                    heappush(heap, found << _PLACE | i)
            h = before[i]
            if h >= 0 and (found := pair(symbols[h] << _BITS | symbol)) is not None:
                heappush(heap, found << _PLACE | h)
        return count

    def _remember(self, text: str, n: int) -> int:
        if len(text) < 100:
            if len(self.seen) >= _REMEMBERED:
                self.seen.clear()
            self.seen[text] = n
        return n

    def _between_gaps(self, text: str) -> int:
        n = self.seen.get(text)
        if n is None:
            n = 0
            pieces = [text] if text.lstrip(" ").isalpha() and text[:2] != "  " else self.pieces.findall(text)
            for piece in pieces:
                known = self.seen.get(piece)
                n += self._remember(piece, self.merged(piece)) if known is None else known
            if len(pieces) > 1:
                self._remember(text, n)
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text. A special token's string counts as that one token."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            first, *rest = self.gap.split(part)
            total += self._between_gaps(first) if first else 0
            seen = self.seen
            for chunk in rest:
                n = seen.get(" " + chunk)
                total += self._between_gaps(" " + chunk) if n is None else n
        return total


@lru_cache(maxsize=2)
def _shared_counter(merges: tuple[tuple[str, str], ...], special: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(merges, special)


def token_counts(docs: DataFrame, counter: TokenCounter, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit), one row per document; NULL counts as an empty text."""

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    counted = docs.select(F.col(id_column).alias("id"),
                          F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens(text_column).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizers`` is the vocabulary folder, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    counter = TokenCounter.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), counter).withColumnRenamed("id", "doc_id")
