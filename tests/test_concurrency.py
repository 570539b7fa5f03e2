"""Interval sweeps against a plain count at every moment, on rows made up for these tests."""

from __future__ import annotations

import datetime
import random

from encore.plans import concurrency

DAY = concurrency.DAY_MS
START = 19_700 * DAY  # a day in 2023


def spans(seed: int, n: int):
    rng = random.Random(seed)
    begins = [START + DAY - 4_000_000 + rng.randrange(8_000_000) // 1000 * 1000 for _ in range(n)]
    return [(rng.randrange(4), rng.randrange(5), b, b + rng.choice([1, 1000, 90_000, 200_000, 3_000_000])) for b in begins]


def test_daily_peaks_equal_a_plain_count(spark):
    rows = spans(1, 150)
    moments = {m for _, _, b, e in rows for m in (b, e)} | {START + k * DAY for k in range(4)}
    best = {}
    for m in sorted(moments):
        n = sum(b <= m < e for _, _, b, e in rows)
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=m // DAY)
        if n > best.get(day, (0, 0))[0]:
            best[day] = n, m
    got = concurrency.daily_peaks(spark.createDataFrame(rows, "user_id int, session_id int, begins long, ends long")).collect()
    assert {r.day: (r.peak_plays, r.peak_at) for r in got} == best and len(best) == 2


def test_a_play_across_midnight_peaks_on_both_days(spark):
    got = concurrency.daily_peaks(spark.createDataFrame([(START + DAY - 5, START + DAY + 5)], "begins long, ends long")).collect()
    assert sorted(r.peak_at for r in got) == [START + DAY - 5, START + DAY] and all(r.peak_plays == 1 for r in got)
    until = spark.createDataFrame([(START + DAY - 5, START + DAY)], "begins long, ends long")
    assert concurrency.daily_peaks(until).count() == 1


def test_shared_accounts_equal_a_plain_count(spark):
    rows = spans(2, 60) + [(9, 1, START, START + 50), (9, 1, START + 10, START + 90), (9, 2, START + 90, START + 95)]
    expected = {}
    for user in {u for u, *_ in rows}:
        own = [r for r in rows if r[0] == user]
        cuts = sorted({m for r in own for m in r[2:]})
        open_ = [(len({s for _, s, b, e in own if b <= m < e}), m, after - m) for m, after in zip(cuts, cuts[1:])]
        shared = [x for x in open_ if x[0] > 1]
        if shared:
            expected[user] = max(n for n, _, _ in shared), sum(ms for _, _, ms in shared), min(m for _, m, _ in shared)
    got = concurrency.shared_moments(spark.createDataFrame(rows, "user_id int, session_id int, begins long, ends long")).collect()
    assert {r.user_id: (r.peak_sessions, r.shared_ms, r.first_shared) for r in got} == expected and 9 not in expected


def test_play_lengths_are_cut_to_whole_milliseconds(spark):
    rows = [("NextSong", 100, 1.0004), ("NextSong", 100, 1.000996), ("NextSong", 100, 0.0004), ("NextSong", 100, 99999.0),
            ("NextSong", 100, None), ("NextSong", None, 1.0), ("Home", 100, 1.0)]
    got = concurrency.play_spans(spark.createDataFrame(rows, "page string, ts long, length double")).collect()
    assert sorted((r.begins, r.ends) for r in got) == [(100, 1100), (100, 1101)]
