"""Streaming jobs over landed line files: restarts lose and repeat nothing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from encore.plans import staging
from encore.session import fresh_dir
from encore.streaming import logstream
from encore.tables import STAGING_EVENTS

from oracle import multiset
from rows import BASE_TS, event, line

MIN = 60_000


def _batches():
    """Three landings; the third carries late lines and a redelivered copy."""
    first = [line(ts=BASE_TS + i * MIN, itemInSession=i, sessionId=1) for i in range(4)]
    second = [line(ts=BASE_TS + 2 * 3_600_000 + i * MIN, itemInSession=i, sessionId=2, userId="8",
                   level="paid") for i in range(3)] + ["{broken", "  "]
    third = [line(ts=BASE_TS + 40 * MIN, itemInSession=9, sessionId=1),  # late, bridges the gap
             first[0],                                                   # redelivered
             json.dumps(event(ts=BASE_TS + 86_400_000, page="Home", song=None, length=None))]
    return [first, second, third]


def _land(spark, folder, index, bodies):
    (spark.createDataFrame([(f"log_data/2024/03/2024-03-{18 + index:02d}-e.json", i + 1, b)
                            for i, b in enumerate(bodies)], "file string, line_no int, body string")
     .coalesce(1).write.parquet(f"{folder}/landing-{index}"))


def _all_lines(spark, folder):
    return spark.read.parquet(f"{folder}/landing-*")


def _run_in_stages(spark, start, result):
    folder = fresh_dir(spark, "stream_test")
    source = f"{folder}/landing-*"
    sink, ckpt = f"{folder}/sink", f"{folder}/ckpt"
    for i, bodies in enumerate(_batches()):
        _land(spark, folder, i, bodies)
        start(spark, source, sink, ckpt, files_per_batch=1)   # a restart each time
    start(spark, source, sink, ckpt)                           # nothing new: no change
    return folder, result(spark, sink)


def test_stage_stream_matches_batch_quarantine(spark):
    folder, got = _run_in_stages(spark, logstream.stage_events_stream, logstream.stage_events_result)
    lines = _all_lines(spark, folder)
    want = staging.staged_lines(lines)
    want = want.select("file", "line_no", F.col("reason").isNull().alias("loaded"),
                       *STAGING_EVENTS.names)
    assert got.count() == 11
    assert multiset(got.drop("reason").collect()) == multiset(want.collect())


def test_dedupe_stream_emits_each_record_once(spark):
    folder, got = _run_in_stages(spark, logstream.dedupe_events_stream, logstream.dedupe_events_result)
    want = staging.distinct_records(staging.loaded_lines(_all_lines(spark, folder))).drop("copies")
    assert multiset(got.collect()) == multiset(want.collect())
    assert got.count() == 9


def test_minute_and_day_streams_count_late_and_repeated_lines(spark):
    _, minutes = _run_in_stages(spark, logstream.plays_per_minute_stream,
                                logstream.plays_per_minute_result)
    got = {r["window_start"]: (r["plays"], r["listeners"]) for r in minutes.collect()}
    assert got[BASE_TS] == (2, 1)            # the redelivered copy counts again
    assert got[BASE_TS + 40 * MIN] == (1, 1)
    assert sum(p for p, _ in got.values()) == 9
    _, days = _run_in_stages(spark, logstream.daily_active_users_stream,
                             logstream.daily_active_users_result)
    rows = {str(r["day"]): (r["users"], r["paid_users"], r["plays"]) for r in days.collect()}
    assert rows == {"2024-03-18": (2, 1, 9), "2024-03-19": (1, 0, 0)}


def test_session_stream_merges_sessions_on_late_lines(spark):
    _, sessions = _run_in_stages(spark, logstream.user_points_stream,
                                 logstream.user_sessions_result)
    got = sorted((r["user_id"], r["session_no"], r["rows"]) for r in sessions.collect())
    # User 7: minutes 0-3 and the late minute 40 are more than 30 minutes apart: two
    # sessions, then the next day's line a third. User 8: one session.
    assert got == [(7, 1, 4), (7, 2, 1), (7, 3, 1), (8, 1, 3)]


def test_fact_stream_keys_continue_across_batches_and_restarts(spark):
    from encore.operators import star
    from rows import song
    import json as _json

    folder = fresh_dir(spark, "stream_facts_test")
    fact_path, quarantine, ckpt = f"{folder}/facts", f"{folder}/quarantine", f"{folder}/ckpt"
    history = spark.createDataFrame(
        [(41, BASE_TS - 10, "7", "free", None, None, "1", "Here", "agent")],
        "songplay_id bigint, start_time bigint, user_id string, level string, song_id string, "
        "artist_id string, session_id string, location string, user_agent string")
    logstream.seed_fact_table(history, fact_path)
    songs = star.songs(spark.createDataFrame([_json.loads(_json.dumps(song()))]).selectExpr(
        "artist_id", "CAST(artist_latitude AS float) AS artist_latitude", "artist_location",
        "CAST(artist_longitude AS float) AS artist_longitude", "artist_name",
        "CAST(duration AS decimal(9,5)) AS duration", "CAST(num_songs AS int) AS num_songs",
        "song_id", "title", "CAST(year AS int) AS year"))
    source = f"{folder}/landing-*"
    for i, bodies in enumerate(_batches()):
        _land(spark, folder, i, bodies)
        logstream.songplays_append_stream(spark, source, songs, fact_path, quarantine, ckpt,
                                          files_per_batch=1)
    logstream.songplays_append_stream(spark, source, songs, fact_path, quarantine, ckpt)
    keys = sorted(r["songplay_id"] for r in logstream.songplays_result(spark, fact_path).collect())
    # 4 + 3 + 2 titled plays after the stored key 41 (the Home line is not a play).
    assert keys == [41] + list(range(42, 51))


def test_day_and_minute_streams_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        _, days = _run_in_stages(spark, logstream.daily_active_users_stream,
                                 logstream.daily_active_users_result)
        _, minutes = _run_in_stages(spark, logstream.plays_per_minute_stream,
                                    logstream.plays_per_minute_result)
        day_rows = {str(r["day"]): (r["users"], r["paid_users"], r["plays"]) for r in days.collect()}
        minute_starts = {r["window_start"] for r in minutes.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day_rows == {"2024-03-18": (2, 1, 9), "2024-03-19": (1, 0, 0)}
    assert BASE_TS in minute_starts and BASE_TS + 40 * MIN in minute_starts


def test_late_line_stream_matches_batch_report(spark):
    folder, got = _run_in_stages(spark, logstream.late_lines_stream, logstream.late_lines_result)
    want = staging.late_lines(staging.loaded_lines(_all_lines(spark, folder)))
    assert multiset(got.select("file_day", "event_day", "days_late", "lines").collect()) == \
        multiset(want.select("file_day", "event_day", "days_late", "lines").collect())
    assert got.count() > 0


def test_lines_two_weeks_late_still_count(spark):
    late = BASE_TS - 14 * 86_400_000
    folder = fresh_dir(spark, "late_test")
    for i, bodies in enumerate([[line(ts=BASE_TS), line(ts=late)], [line(ts=late, itemInSession=5), line(ts=late, userId="8")]]):
        _land(spark, folder, i, bodies)
        for start, name in ((logstream.plays_per_minute_stream, "minutes"), (logstream.daily_active_users_stream, "days")):
            start(spark, f"{folder}/landing-*", f"{folder}/{name}", f"{folder}/ckpt-{name}")
    minutes = {r["window_start"]: (r["plays"], r["listeners"])
               for r in logstream.plays_per_minute_result(spark, f"{folder}/minutes").collect()}
    assert minutes == {BASE_TS - BASE_TS % MIN: (1, 1), late - late % MIN: (3, 2)}
    days = sorted((r["plays"], r["users"]) for r in logstream.daily_active_users_result(spark, f"{folder}/days").collect())
    assert days == [(1, 1), (3, 2)]
