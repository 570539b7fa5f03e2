"""The staged-line rules, checked line by line against a plain-Python reading of them.

Every line of the odd and sf0.01 log tables and every song file is parsed
both ways; the loaded/bad decision and the typed numeric values must agree.
"""

from __future__ import annotations

import decimal
import json

import pytest

from encore.plans import staging
from encore.sources.tables import log_lines, song_files
from encore.tables import STAGING_EVENTS, STAGING_SONGS

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _number_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return v.strip() if isinstance(v, str) else repr(v)


def _typed(v, dtype, width):
    """(value, ok) for one JSON value under the staging rules."""
    if v is None:
        return None, True
    if dtype == "string":
        if not isinstance(v, str):
            return None, None  # a non-string value for a text column: not compared
        return v, len(v.encode("utf-8")) <= (width or 250)
    text = _number_text(v)
    if text == "":
        return None, True
    try:
        d = decimal.Decimal(text)
    except decimal.InvalidOperation:
        return None, False
    if not d.is_finite():
        return None, False
    if dtype in INT_RANGE:
        lo, hi = INT_RANGE[dtype]
        return (int(d), True) if d == d.to_integral_value() and lo <= d <= hi else (None, False)
    if dtype == "decimal(9,5)":
        q = d.quantize(decimal.Decimal("0.00001"), rounding=decimal.ROUND_HALF_UP)
        return (q, True) if abs(q) <= decimal.Decimal("9999.99999") else (None, False)
    return float(d), True


def expected(body, spec):
    """None for a skipped line, else (ok, {column: value})."""
    if body.strip() == "":
        return None
    try:
        obj = json.loads(body.strip(" \t\r\n"), object_pairs_hook=_no_duplicate_keys)
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}
    values, ok = {}, True
    for name, dtype in spec.columns:
        value, good = _typed(obj.get(name), dtype, spec.widths.get(name))
        if good is None:
            return None
        ok = ok and good
        values[name] = value
    return ok, values


NUMERIC_EVENTS = ["itemInSession", "length", "registration", "sessionId", "status", "ts", "userId"]
NUMERIC_SONGS = ["artist_latitude", "artist_longitude", "duration", "num_songs", "year"]


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    return a == b


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_log_lines_follow_the_rules(spark, data_root, folder):
    lines = log_lines(spark, f"{data_root}/{folder}")
    got = {(r["file"], r["line_no"]): r for r in staging.staged_lines(lines).collect()}
    checked = 0
    for row in lines.collect():
        want = expected(row["body"], STAGING_EVENTS)
        key = (row["file"], row["line_no"])
        if want is None:
            continue
        ok, values = want
        assert (got[key]["reason"] is None) == ok, (row["body"][:200], got[key]["reason"])
        if ok:
            for c in NUMERIC_EVENTS:
                assert _same(got[key][c], values[c]), (c, got[key][c], values[c])
        checked += 1
    assert checked > 100


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_song_files_follow_the_rules(spark, data_root, folder):
    files = song_files(spark, f"{data_root}/{folder}")
    got = {r["file"]: r for r in staging.staged_files(files).collect()}
    for row in files.collect():
        want = expected(row["body"], STAGING_SONGS)
        if want is None:
            continue
        ok, values = want
        assert (got[row["file"]]["reason"] is None) == ok, (row["body"][:200], got[row["file"]]["reason"])
        if ok:
            for c in NUMERIC_SONGS:
                assert _same(got[row["file"]][c], values[c]), (c, got[row["file"]][c], values[c])
