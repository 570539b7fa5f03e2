"""Text probabilities against plain sums over all segmentations, on texts made up for these tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import cache
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import lattice
from encore.llm.wordhash import SPACED_WORDS, blocks, mix
from test_text_operators import ODD, WHITE, frame, text


@pytest.fixture(scope="module")
def pieces():
    return lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_word_probabilities_sum_over_all_segmentations(pieces):
    @cache
    def weight(piece: bytes, opening: bool) -> float:
        # A lone byte of a longer character is no text, so its hash is taken from the bytes as they are.
        found = next(blocks(pa.array([piece], pa.binary()), SPACED_WORDS)).hashes
        where, which = pieces.find(mix(found ^ lattice._BEGINS) if opening else found)
        return exp(pieces.weights[which[0]]) if len(where) else 0.0

    def total(word: bytes) -> float:
        @cache
        def rest(at: int) -> float:
            return exp(pieces.end) if at == len(word) else sum(weight(word[at:k], False) * rest(k) for k in range(at + 1, len(word) + 1))

        return exp(pieces.bare) * rest(0) - exp(pieces.bare) * exp(pieces.end) * (not word) + sum(
            weight(word[:k], True) * rest(k) for k in range(1, len(word) + 1))

    words = ["the", "a", "unbelievably", "x9!q", "größe", "漢字", "\U0001d54f", "ñññ", "zz" * 20]
    got = np.concatenate([lattice.word_log_probabilities(block, pieces) for block in blocks(pa.array(words), SPACED_WORDS)])
    assert got == pytest.approx([log(total(word.encode())) for word in words], abs=1e-9)


def test_expected_uses_add_up_to_whole_words(pieces):
    words = ["reading", "größe", "漢字", "a"]
    block = next(blocks(pa.array(words), SPACED_WORDS))
    used, bare = lattice.expected_uses(block, pieces)
    # Every word begins either with an opening piece or with a bare mark.
    assert used[pieces.begins].sum() + bare == pytest.approx(len(words))


def test_counts_and_base_scores_equal_plain_ones(spark, pieces):
    docs = ODD + [(100 + i, text(i % 40, 30)) for i in range(80)]
    split = lambda t: re.findall(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in docs if (i or 0) < 150 for w in split(t))
    n, v = counts.total(), len(counts)

    def plain(t):
        words = split(t)
        return len(words), sum(counts[w] > 0 for w in words), n, pytest.approx(sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))

    rows = frame(spark, docs)
    scored = {most: lattice.score_texts(rows, F.coalesce("doc_id", F.lit(0)) < 150, pieces, frequent=most).collect() for most in (lattice.FREQUENT, 20)}
    order = lambda r: (r[0] or -1, r[2], r[5])
    got = [(r.id, (r.n_tokens, r.n_known, r.train_tokens, r.base_score)) for r in scored[20]]
    for i, row in got:
        assert any(row == plain(t) for k, t in docs if k == i)
    assert len(got) == len(docs)
    # Whether a word is sent to all tasks or looked up by a join changes no score.
    few, many = (np.array([[r.base_score, r.score] for r in sorted(found, key=order)]) for found in scored.values())
    assert few == pytest.approx(many)
    assert (few < 0).all()


def test_unseen_words_of_the_language_are_likelier_than_noise(spark, pieces):
    docs = [(i, text(i, 60)) for i in range(100)] + [(200, "reading houses rivering"), (201, "xqzvkjw qqwzxjv kkzqxwvjq")]
    got = {r.id: r for r in lattice.score_texts(frame(spark, docs), F.col("doc_id") < 100, pieces).collect()}
    assert got[200].n_known == got[201].n_known == 1
    assert got[200].score > got[201].score


def test_no_documents_and_no_training_texts(spark, pieces):
    assert lattice.score_texts(frame(spark, []).limit(0), F.lit(True), pieces).count() == 0
    got = lattice.score_texts(frame(spark, ODD[:5]), F.lit(False), pieces).collect()
    assert {r.train_tokens for r in got} == {0} and all(np.isfinite(r.score) for r in got)
