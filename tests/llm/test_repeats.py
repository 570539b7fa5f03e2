"""Repeated runs against a search of every period, on word sequences made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import repeats
from test_text_operators import ODD, WHITE, frame, text


def plain_runs(words, least=6, times=4):
    """Every longest stretch of each period that has no smaller period, found period by period."""
    found = []
    for period in range(1, len(words) // times + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            stretch = words[start:i]
            if len(stretch) >= max(least, times * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6), st.sampled_from([(6, 4), (2, 2), (9, 3)]))
def test_runs_equal_a_search_of_every_period(parts, limits):
    words = [w for part, n in parts for w in part * n]
    catcher = repeats.SquareCatcher(*limits)
    for word in words:
        catcher.append(word)
    assert catcher.finish() == plain_runs(words, *limits)


def test_runs_and_shortened_texts_of_documents(spark):
    pick = random.Random(3)
    cycle = [f"w{i}" for i in range(700)]
    rows = ODD + [(50, " ".join(cycle * 5)), (51, "ab " * 40 + "x\n" + "c d\t" * 30), (52, "A a A a A a a a a a a a"), (53, "no " * 5)]
    rows += [(60 + i, " ".join(pick.choice("ab") for _ in range(400))) for i in range(20)]
    got = repeats.repeated_runs(frame(spark, rows)).collect()

    def plain(t):
        words = re.findall(WHITE, t or "")
        # The longest text starts again after 23 * 97 words; a search of all its periods would take too long.
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 23 * 97)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)

    found = lambda r: [tuple(run) for run in r.runs]
    assert sorted(((r.id or -1), found(r), r.text) for r in got) == sorted(((i or -1), *plain(t)) for i, t in rows)
    assert {r.id: found(r) for r in got}[50] == [(0, 3500, 700)]


def test_reports_name_the_longest_run(spark):
    rows = [(1, "a " * 8 + "b c " * 4), (2, text(3, 9)), (3, None)]
    got = {r.id: r for r in repeats.run_report(repeats.repeated_runs(frame(spark, rows))).collect()}
    # Both runs have eight words, so the first one counts.
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 0, 8, 1, 8000)
    assert all((got[i].n_runs, got[i].start, got[i].exponent_milli) == (0, None, None) for i in (2, 3))
    assert repeats.run_report(repeats.repeated_runs(frame(spark, []).limit(0))).count() == 0
    with pytest.raises(ValueError):
        repeats.repeated_runs(frame(spark, rows), times=1)
