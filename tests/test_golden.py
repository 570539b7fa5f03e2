"""A small hand-made warehouse run whose every output row is known.

The catalog and events below are made up for the test. They cover one and
two catalog matches, a level change, a length that misses by 0.00001, a
case difference, a repeated time, an untitled play, a NULL length, an
anonymous row and a user who never plays.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from encore.functions.timeparts import as_float32_ms, calendar_columns
from encore.plans import pipeline, questions, warehouse
from encore.session import fresh_namespace

CATALOG = [
    ("SO1", "Blue Hour", 200.12345, 2001, "AR1", "North", "Oslo", 59.75, 10.75),
    ("SO2", "Blue Hour", 200.12345, 0, "AR2", "South", None, None, None),
    ("SO3", "Red Sky", 180.5, 1999, "AR1", "North", "Oslo", 59.75, 10.75),
    ("SO4", "Low Tide", 95.00001, 2010, "AR1", "North feat. West", "Oslo", 59.75, 10.75),
    ("SO5", "Idle", 60.0, 0, "AR2", "South", None, None, None),
]

EVENTS = [  # ts, page, user, level, session, item, artist, song, length
    (1546214400000, "NextSong", "10", "free", 182, 1, "North", "Red Sky", 180.5),
    (1609459200000, "NextSong", "10", "paid", 182, 0, "North", "Blue Hour", 200.12345),
    (1709251199999, "NextSong", "11", "free", 338, 4, "North", "Low Tide", 95.00002),
    (1709251199999, "NextSong", "12", "free", 400, 0, "North", "red sky", 180.5),
    (1710037800000, "NextSong", "12", "free", 400, 1, None, None, None),
    (1725408000000, "NextSong", "11", "free", 338, 5, "North", "Red Sky", None),
    (1725408001000, "Home", "", "free", 500, 0, None, None, None),
    (1725408002000, "Home", "13", "free", 501, 0, None, None, None),
]


def _song_body(row):
    keys = ("song_id", "title", "duration", "year", "artist_id", "artist_name",
            "artist_location", "artist_latitude", "artist_longitude")
    return json.dumps({"num_songs": 1, **dict(zip(keys, row))})


def _event_body(row):
    ts, page, user, level, session, item, artist, song, length = row
    named = bool(user)
    return json.dumps({
        "artist": artist, "auth": "Logged In" if named else "Guest",
        "firstName": f"First{user}" if named else None, "gender": "F" if named else None,
        "itemInSession": item, "lastName": f"Last{user}" if named else None, "length": length,
        "level": level, "location": "Town" if named else None, "method": "PUT", "page": page,
        "registration": None, "sessionId": session, "song": song, "status": 200, "ts": ts,
        "userAgent": "Agent" if named else None, "userId": user})


@pytest.fixture(scope="module")
def inputs(spark):
    files = spark.createDataFrame([(f"song_data/A/B/C/{r[0]}.json", _song_body(r)) for r in CATALOG],
                                  "file string, body string")
    lines = spark.createDataFrame(
        [("log_data/2024/09/2024-09-04-events.json", i + 1, _event_body(r))
         for i, r in enumerate(EVENTS)], "file string, line_no int, body string")
    return files, lines


def test_one_and_two_runs(spark, inputs):
    files, lines = inputs
    live = fresh_namespace(spark, "golden")
    assert all(s == "ok" for _, _, s in pipeline.run(spark, files, lines, live, mode="append"))
    one = pipeline.table_counts(spark, live)
    assert {t: one[t] for t in ("users", "songs", "artists", "time", "songplays")} == {
        "users": 4, "songs": 5, "artists": 3, "time": 6, "songplays": 6}
    fact = warehouse.read(spark, live, "songplays").orderBy("songplay_id").collect()
    assert [r["songplay_id"] for r in fact] == [1, 2, 3, 4, 5, 6]
    assert [r["song_id"] for r in fact] == ["SO3", "SO1", "SO2", None, None, None]
    users = warehouse.read(spark, live, "users")
    assert users.where("user_id = 10").count() == 2 and users.where("user_id = 13").count() == 0
    assert warehouse.read(spark, live, "artists").where("artist_id = 'AR1'").count() == 2
    assert warehouse.read(spark, live, "time").where("start_time = 1709251199999").count() == 2

    pipeline.run(spark, files, lines, live, mode="append")
    two = pipeline.table_counts(spark, live)
    assert {t: two[t] for t in ("users", "songs", "artists", "time", "songplays")} == {
        "users": 8, "songs": 15, "artists": 6, "time": 18, "songplays": 30}


def test_listener_questions(spark):
    rows = [(ts, page, user, level, session, item, artist, song, length,
             f"First{user}" if user else None, f"Last{user}" if user else None)
            for ts, page, user, level, session, item, artist, song, length in EVENTS]
    events = spark.createDataFrame(
        rows, "ts bigint, page string, userid string, level string, sessionid int, "
              "iteminsession int, artist string, song string, length double, "
              "firstname string, lastname string")
    q1 = [tuple(r) for r in questions.song_at(events, 338, 4).collect()]
    assert [(a, s, float(n)) for a, s, n in q1] == [("North", "Low Tide", 95.00002)]
    q2 = [r["song"] for r in questions.playlist(events, 10, 182).collect()]
    assert q2 == ["Blue Hour", "Red Sky"]
    q3 = sorted(r["user_id"] for r in questions.listeners(events, "Red Sky").collect())
    assert q3 == [10, 11]


def test_calendar_values(spark):
    expected = {
        1546214400000: (0, 31, 1, "DECEMBER ", 2018, "MONDAY   "),
        1609459200000: (0, 1, 53, "JANUARY  ", 2021, "FRIDAY   "),
        1709251199999: (23, 29, 9, "FEBRUARY ", 2024, "THURSDAY "),
        1710037800000: (2, 10, 10, "MARCH    ", 2024, "SUNDAY   "),
        1725408000000: (0, 4, 36, "SEPTEMBER", 2024, "WEDNESDAY"),
    }
    got = spark.createDataFrame([(t,) for t in expected], "ts bigint").select(
        "ts", *calendar_columns("ts")).collect()
    assert {r["ts"]: tuple(r)[1:] for r in got} == expected
    rounded = spark.range(1).select(as_float32_ms(F.lit(1704067199000)).alias("t")).first()["t"]
    assert rounded == 1704067203072
