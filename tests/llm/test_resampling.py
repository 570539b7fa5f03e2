"""Resampling towards a target against a plain version, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

from encore.llm import resampling
from test_text_operators import ODD, frame, text


def plain_features(t):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    return words, Counter(crc32(f.encode()) % resampling.BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def plain_sample(docs, target, percent, least_words):
    own = [(i, *plain_features(t)) for i, t in docs]
    every, wanted = (sum((f for *_, f in rows), Counter()) for rows in (own, [plain_features(t) for t in target]))
    s, t, n = every.total(), wanted.total(), resampling.BUCKETS
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * (s + n) / ((every[b] + 1) * (t + n))))
    rows = []
    for i, words, found in own:
        weight = sum(gain(b) * k for b, k in found.items()) // max(found.total(), 1)
        u = (int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append((i, len(words), found.total(), weight, weight + floor(-1000 * log(-log(u)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = able[:len(able) * percent // 100]
    return rows, [r[0] for r in drawn]


def test_the_sample_equals_a_plain_one(spark):
    docs = ODD + [(100 + i, text(i, 15 + i)) for i in range(60)] + [(200, "Ünï-CÔDÉ ß ſ İ " * 9), (201, "--a--b--" * 12)]
    target = [text(i, 40) for i in range(0, 20, 2)] + [None, "", "--"]
    got = resampling.resample(frame(spark, docs), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    rows, drawn = plain_sample(docs, target, 25, 20)
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(((r.id, r.n_words, r.n_features, r.weight, r.score) for r in got), key=key) == sorted(rows, key=key)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1)) and [r.id for r in ranked] == drawn


def test_texts_like_the_target_are_drawn_more_often(spark):
    docs = frame(spark, [(i, " ".join(f"{'good' if i % 4 == 0 else 'other'}{(i * 7 + k * k) % 50}" for k in range(60))) for i in range(400)])
    drawn = resampling.resample(docs, docs.where("doc_id < 80 AND doc_id % 4 = 0")).where("rank IS NOT NULL").collect()
    assert len(drawn) == 100 and sum(r.id % 4 == 0 for r in drawn) >= 70


def test_empty_tables(spark):
    none, some = frame(spark, []).limit(0), frame(spark, [(i, text(i, 30)) for i in range(8)])
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none).where("rank IS NOT NULL").count() == 2
