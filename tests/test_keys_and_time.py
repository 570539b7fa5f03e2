"""Properties: calendar fields ignore the session time zone; keys ignore partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.functions.keys import with_surrogate_key
from encore.functions.timeparts import calendar_columns
from encore.plans import calendar


def test_calendar_fields_do_not_depend_on_session_time_zone(spark, tiny):
    utc = sorted(calendar.calendar_parts(spark, tiny).collect())
    names = sorted(calendar.calendar_names(spark, tiny).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(calendar.calendar_parts(spark, tiny).collect()) == utc
        assert sorted(calendar.calendar_names(spark, tiny).collect()) == names
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_iso_week_and_padding_at_year_end(spark):
    # 2023-12-31 (Sunday, ISO week 52), 2024-01-01 (Monday, week 1), 2024-02-29 (leap day).
    ms = [1704024000000, 1704110400000, 1709208000000]
    rows = spark.createDataFrame([(m,) for m in ms], "ts bigint").select(
        "ts", *calendar_columns("ts")).orderBy("ts").collect()
    assert [(r["week"], r["year"], r["day"]) for r in rows] == [(52, 2023, 31), (1, 2024, 1),
                                                                  (9, 2024, 29)]
    assert rows[0]["month"] == "DECEMBER " and rows[0]["weekday"] == "SUNDAY   "
    assert rows[2]["weekday"] == "THURSDAY "


def test_surrogate_keys_are_dense_and_partition_independent(spark):
    rnd = random.Random(5)
    # Made-up rows with repeated values, ties and NULLs in the ordering columns.
    rows = [(rnd.choice([1, 2, 3, None]), rnd.choice(["a", "b", None]), rnd.randint(0, 4))
            for _ in range(300)]
    base = spark.createDataFrame(rows, "t int, u string, v int")
    results = []
    for parts in (1, 3, 8):
        keyed = with_surrogate_key(base.repartition(parts), "k", ["t", "u", "v"], partitions=parts)
        got = sorted((r["k"], r["t"], r["u"], r["v"]) for r in keyed.collect())
        assert [k for k, *_ in got] == list(range(1, 301))
        results.append(got)
    assert results[0] == results[1] == results[2]
    ordered = [tuple(x) for x in sorted(rows, key=lambda r: tuple(
        (v is None, v if v is not None else 0) for v in r))]
    assert [(t, u, v) for _, t, u, v in results[0]] == ordered


def test_keys_continue_after_an_offset(spark):
    base = spark.range(50).select(F.col("id").alias("x"))
    keyed = with_surrogate_key(base, "k", ["x"], start=1001)
    assert sorted(r["k"] for r in keyed.collect()) == list(range(1001, 1051))
