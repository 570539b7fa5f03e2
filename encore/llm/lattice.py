"""Text probabilities from a lattice of subword pieces.

A word can be cut into the pieces of an existing vocabulary in many ways. Its
probability is the sum over all of them, found by a forward recursion over the word's
bytes in log space. The vocabulary's own scores give the first piece weights; the words
of the corpus then refine them. Words seen in training also keep a share of their
own frequency, less a discount that is handed to the lattice, so that every text,
also one in unknown words, has a probability above zero.

The word table grows with the corpus and stays on the cluster. Each distinct word goes
through the lattice once. Only piece weights and the most frequent words, both of a
bounded number, travel to the tasks that read the documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import saved, with_row
from encore.llm.wordhash import SPACED_WORDS, Words, blocks, mix

#: Marks a piece that begins a word in the vocabulary file.
MARK = "▁"
ROUNDS = 2  # times that the piece weights are refined
#: Words that are frequent enough to be sent to every task, at most.
FREQUENT = 1 << 18
_FILTER = 22  # bits of the first, quick test whether a span of bytes can be a piece
_BEGINS = np.uint64(0x5851F42D4C957F2D)  # tells pieces that begin a word from equal ones inside


@dataclass
class Pieces:
    """Subword pieces by hash, with log weights.

    ``hashes`` is sorted; ``weights`` belong to it and ``sizes`` lists the pieces'
    lengths in bytes. A word is a first piece, or ``bare`` if it begins with a piece from the
    inside, then further pieces until it ends with log probability ``end``.
    """

    hashes: np.ndarray
    begins: np.ndarray
    sizes: list[int]
    weights: np.ndarray
    bare: float
    end: float

    def __post_init__(self):
        self.quick = np.zeros(1 << _FILTER, dtype=bool)
        self.quick[self.hashes >> np.uint64(64 - _FILTER)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed spans are pieces, and which pieces."""
        maybe = np.flatnonzero(self.quick[hashes >> np.uint64(64 - _FILTER)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        sure = self.hashes[at] == hashes[maybe]
        return maybe[sure], at[sure]

    def refined(self, used: np.ndarray, bare: float, words: float) -> Pieces:
        """New weights from how often each piece was used for ``words`` words; the old ones count as a few uses."""
        used = used + np.exp(self.weights) * 10
        first, inner = used[self.begins].sum() + bare + 1, used[~self.begins].sum()
        end = (words + 1) / (words + inner + 2)
        weights = np.log(used) - np.where(self.begins, np.log(first), np.log(inner) - np.log1p(-end))
        return Pieces(self.hashes, self.begins, self.sizes, weights, float(np.log((bare + 1) / first) - np.log1p(-end)), float(np.log(end)))


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece file, weighted by their scores.

    Scores that are ranks become weights by Zipf's law. Pieces with capitals A-Z or white
    space are left out, because lower-case words never hold them; single bytes
    stand in for characters that the vocabulary lacks.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    weights: dict[tuple[bool, bytes], float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            key = False, bytes([int(piece[3:5], 16)])
        elif model.is_control(i) or model.is_unknown(i) or MARK in piece[1:]:
            continue
        else:
            key = piece.startswith(MARK), piece.removeprefix(MARK).encode()
        if len(key[1].split()) == 1 and key[1].lower() == key[1]:
            rank = model.get_piece_size() if model.is_byte(i) else -model.get_score(i)
            weights[key] = weights.get(key, 0.0) + 1 / (rank + 1)
    keys = list(weights)
    begins = np.array([begin for begin, _ in keys])
    hashes = np.concatenate([words.hashes for words in blocks(pa.array([piece for _, piece in keys]), SPACED_WORDS)])
    hashes = np.where(begins, mix(hashes ^ _BEGINS), hashes)
    order = np.argsort(hashes)
    first = Pieces(hashes[order], begins[order], sorted({len(piece) for _, piece in keys}), np.full(len(keys), -np.inf), 0.0, 0.0)
    share = np.array(list(weights.values()))[order]
    return first.refined(share / share.sum(), 0.1, 0.5)


@dataclass
class Lattice:
    """All ways to cut the words of a block into pieces.

    Every word has a state per byte boundary, numbered on from ``begin`` to
    ``final``. An arc leads from one state to a later one of the same word by way of a piece.
    """

    begin: np.ndarray
    final: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    opening: np.ndarray  # whether the arc's piece begins the word

    def sums(self, weights: np.ndarray, initial: np.ndarray, backward: bool = False) -> np.ndarray:
        """Per state, the log of the summed weight of all paths that lead to it, or from it if ``backward``."""
        source, target, sign = (self.target, self.source, -1) if backward else (self.source, self.target, 1)
        origin = np.repeat(self.final if backward else self.begin, self.final - self.begin + 1)
        order = np.argsort(target, kind="stable")
        step = (sign * (target - origin[target]))[order]
        order = order[np.argsort(step.astype(np.uint16) if len(step) and step.max() < 1 << 16 else step, kind="stable")]
        source, target, weights = source[order], target[order], weights[order]
        step = sign * (target - origin[target])
        # Arcs into one state are neighbours now, and states come in the order of the recursion.
        groups = np.flatnonzero(np.diff(target, prepend=-1))
        ends = np.append(groups[1:], len(target))
        turns = np.flatnonzero(np.diff(step[groups], prepend=-1))
        state = initial.copy()
        for lo, hi in zip(turns.tolist(), [*turns[1:].tolist(), len(groups)]):
            arcs = slice(groups[lo], ends[hi - 1])
            at = target[groups[lo:hi]]
            total = np.logaddexp.reduceat(state[source[arcs]] + weights[arcs], groups[lo:hi] - groups[lo])
            state[at] = np.logaddexp(state[at], total)
        return state


def lattice(words: Words, pieces: Pieces) -> Lattice:
    """Look up every span of bytes of every word among the pieces."""
    length = words.ends - words.starts
    number = np.arange(len(length))
    begin = np.concatenate([[0], np.cumsum(length + 1)[:-1]]).astype(np.int64)[:len(length)]
    word = np.repeat(number, length)
    at = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length) + words.starts[word]
    first, found = words.starts, []
    for size in pieces.sizes:
        fits = at + size <= words.ends[word]
        at, word = at[fits], word[fits]
        hit, piece = pieces.find(words.spans(at, at + size))
        of, begun = word[hit], at[hit] - words.starts[word[hit]]
        found.append((begin[of] + begun, begin[of] + begun + size, piece, np.zeros(len(hit), dtype=bool)))
        fits = first + size <= words.ends[number]
        first, number = first[fits], number[fits]
        hit, piece = pieces.find(mix(words.spans(first, first + size) ^ _BEGINS))
        found.append((begin[number[hit]], begin[number[hit]] + size, piece, np.ones(len(hit), dtype=bool)))
    return Lattice(begin, begin + length, *[np.concatenate(column) for column in zip(*found)])


def _forward(grid: Lattice, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward sums per state, the weight of each arc, and the log probability of each word."""
    # A piece from inside words can only come first after a bare mark, which the opening pieces do not need.
    weights = pieces.weights[grid.piece] - np.where(grid.opening, pieces.bare, 0.0)
    initial = np.full(int(grid.final[-1]) + 1 if len(grid.final) else 0, -np.inf)
    initial[grid.begin] = pieces.bare
    state = grid.sums(weights, initial)
    return state, weights, state[grid.final] + pieces.end


def word_log_probabilities(words: Words, pieces: Pieces) -> np.ndarray:
    """The natural log of each word's probability, over all ways to cut it into pieces."""
    return _forward(lattice(words, pieces), pieces)[2]


def expected_uses(words: Words, pieces: Pieces) -> tuple[np.ndarray, float]:
    """How often each piece is used over all cuts of the words, by probability; and how many words begin with a bare mark."""
    grid = lattice(words, pieces)
    state, weights, total = _forward(grid, pieces)
    initial = np.full(len(state), -np.inf)
    initial[grid.final] = pieces.end
    after = grid.sums(weights, initial, backward=True)
    word = np.repeat(np.arange(len(total)), grid.final - grid.begin + 1)
    share = np.exp(state[grid.source] + weights + after[grid.target] - total[word[grid.source]])
    return np.bincount(grid.piece, weights=share, minlength=len(pieces.hashes)), float(share[~grid.opening & (grid.source == grid.begin[word[grid.source]])].sum())


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Refine the piece weights on a column of distinct words, each counted once, as unseen words resemble rare ones."""
    for _ in range(rounds):
        def uses(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            used, n = np.zeros(len(pieces.hashes) + 2), 0
            for batch in batches:
                for block in blocks(batch.column(0), SPACED_WORDS):
                    found, bare = expected_uses(block, pieces)
                    used += np.concatenate([found, [bare, len(block.hashes)]])
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["piece", "n"])

        rows = words.mapInArrow(uses, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        used = np.zeros(len(pieces.hashes) + 2)
        for row in rows:
            used[row["piece"]] = row["n"]
        if not rows:
            break
        pieces = pieces.refined(used[:-2], used[-2], used[-1])
    return pieces


def word_counts(docs: DataFrame) -> DataFrame:
    """(hash, word, n, trained) of all distinct words; needs columns (training, text). ``trained`` counts training texts only."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(0).to_numpy(zero_copy_only=False)
            for words in blocks(batch.column(1), SPACED_WORDS, 1 << 21):
                if not len(words.hashes):
                    continue
                hashes, at, inverse, n = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
                trained = np.bincount(inverse, weights=training[words.row:words.row + words.texts][words.owner()], minlength=len(n))
                # Words and the gaps between them share one buffer; every other entry is a word.
                edges = np.stack([words.starts, words.ends], axis=1).ravel()
                spans = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                              [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(lower[words.data])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), spans.take(pa.array(2 * at)).cast(pa.binary()).cast(pa.string()),
                     pa.array(n), pa.array(trained.astype(np.int64))], ["hash", "word", "n", "trained"])

    return (docs.select("training", "text").mapInArrow(count, "hash long, word string, n long, trained long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")))


def word_scores(words: DataFrame, pieces: Pieces, texts: int) -> tuple[DataFrame, dict[str, float]]:
    """Score each distinct word: (hash, n, known, base, score), and the scores and counts that hold for text ends.

    ``base`` is the log10 frequency with half a count added, ``score`` the model's
    log10 probability. ``texts`` training texts have one end each.
    """
    seen = lambda k: F.count_if(F.col("trained") == k)
    total = words.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("n"), F.count_if(F.col("trained") > 0).alias("distinct"),
                      seen(1).alias("once"), seen(2).alias("twice")).first()
    tokens, ends = total["n"] + texts, (texts + 0.5) / (total["n"] + texts + 1)
    discount = (total["once"] + 0.5) / (total["once"] + 2 * total["twice"] + 1)
    scale = tokens + 0.5 * (total["distinct"] + (texts > 0) + 1)
    left = discount * total["distinct"] / total["n"] if total["n"] else 1.0

    @F.arrow_udf("double")
    def by_pieces(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *[word_log_probabilities(block, pieces) for block in blocks(column, SPACED_WORDS)]]))

    lattice_part = F.col("pieces") + F.log(F.lit(left))
    own = (F.col("trained") - discount) / F.lit(float(max(total["n"], 1)))
    model = F.when(F.col("trained") > 0, F.log(own + F.exp(lattice_part))).otherwise(lattice_part)
    scores = (words.withColumn("pieces", by_pieces("word"))
              .select("hash", "n", (F.col("trained") > 0).cast("long").alias("known"),
                      F.log10((F.col("trained") + 0.5) / F.lit(scale)).alias("base"),
                      ((model + F.log(F.lit(1 - ends))) / F.log(F.lit(10.0))).alias("score")))
    return scores, {"tokens": tokens, "known": int(texts > 0), "base": float(np.log10((texts + 0.5) / scale)), "score": float(np.log10(ends))}


def _frequent(scores: DataFrame, most: int) -> Column:
    """A condition for the most frequent words, at most ``most`` of them, from counts per order of magnitude."""
    level = F.floor(F.log2("n") * 4)
    cut, total = None, 0
    for row in sorted(scores.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row["words"]
        if total > most:
            break
        cut = row["level"]
    return F.lit(False) if cut is None else level >= cut


def score_texts(docs: DataFrame, training: Column, pieces: Pieces, id_column: str = "doc_id", text_column: str = "text",
                frequent: int = FREQUENT) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the documents marked as ``training``.

    Returns (id, training, n_tokens, n_known, train_tokens, base_score, score), one
    row per document. Words are split at ASCII white space with A-Z in lower case;
    the end of a text counts as one more token. NULL, empty and blank texts have
    only that end. Repeated rows are learned from and scored each time. Without
    training texts, all weight lies on the vocabulary's pieces.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_column).alias("text"))
    words = saved(word_counts(rows), "words")
    model = fit_pieces(words.where("trained > 0").select("word"), pieces)
    scored, end = word_scores(words, model, rows.where("training").count())
    scores = saved(scored, "word-scores")
    common = _frequent(scores, frequent)
    table = scores.where(common).select("hash", "known", "base", "score").toPandas()
    table = table.assign(hash=table["hash"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    hashes = table["hash"].to_numpy(np.uint64)
    # One more row, of zeros, for the words that are looked up by a join.
    values = np.vstack([table[["known", "base", "score"]].to_numpy(np.float64), np.zeros((1, 3))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(2), SPACED_WORDS, 1 << 21):
                distinct, inverse = np.unique(words.hashes, return_inverse=True)
                at = np.searchsorted(hashes, distinct)
                known = np.append(hashes, np.uint64(0))[at] == distinct
                at = np.where(known & (at < len(hashes)), at, len(hashes))[inverse]
                rare = at == len(hashes)
                # Without any words, the sums would be whole numbers.
                sums = [np.bincount(words.owner(), weights=values[at, k], minlength=words.texts).astype(np.float64) for k in range(3)]
                offsets = np.concatenate([[0], np.cumsum(rare)])[words.first]
                part = slice(words.row, words.row + words.texts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(part.start, words.texts) for k in range(2)], pa.array(words.counts), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words.hashes[rare].view(np.int64)))],
                    ["id", "training", "words", "known", "base", "score", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    texts = saved(with_row(rows.mapInArrow(read, f"id {kind}, training boolean, words long, known long, base double, score double, rare array<long>")), "texts")
    names = ["known", "base", "score"]
    others = (texts.select("row", F.explode("rare").alias("hash")).join(scores.where(~common).select("hash", *names), "hash")
              .groupBy("row").agg(*[F.sum(name).alias(f"rare_{name}") for name in names]))
    total = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) + F.lit(end[name])
    return texts.join(others, "row", "left").select(
        "id", "training", (F.col("words") + 1).alias("n_tokens"), total("known").alias("n_known"), F.lit(end["tokens"]).cast("long").alias("train_tokens"),
        total("base").alias("base_score"), total("score").alias("score"))


def scored_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probabilities of every document, learned from four fifths; ``tokenizers`` is the vocabulary folder, by default $TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    pieces = read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scored = score_texts(docs, ~held_out, pieces)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
