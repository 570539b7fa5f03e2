"""Changes to stored tables: what they do, and that a second run does nothing. All names and rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from encore.plans import changes, warehouse
from encore.session import fresh_namespace
from encore.tables import SONGPLAYS

from rows import BASE_TS, files_frame, line, lines_frame, song


@pytest.fixture()
def stored(spark):
    """A songs table with 'Song A', and the path to work in."""
    namespace = fresh_namespace(spark, "changes")
    catalog = spark.createDataFrame([song()])
    return namespace, changes._songs_table(spark, namespace, catalog)


def contents(spark, table):
    return sorted(map(str, spark.table(table).collect()))


def test_a_batch_is_loaded_once_however_often_it_comes(spark, stored):
    namespace, songs = stored
    plays = f"{namespace}.songplays"
    spark.sql(f"CREATE TABLE {plays} ({SONGPLAYS.ddl()}, record string) USING parquet")
    spark.sql(f"INSERT INTO {plays} VALUES (40, 1, '7', 'free', NULL, NULL, '1', 'x', 'y', NULL)")
    lines = lines_frame(spark, [line(), line(), line(song="New", ts=BASE_TS + 1), line(song="None", ts=BASE_TS + 2), line(userId="", song="z"), "{"])
    files = files_frame(spark, [json.dumps(song(song_id=f"SONEW{i}", title="New")) for i in range(2)] + ["["])
    changes.load_batch(spark, lines.limit(2), files.limit(1), songs, plays, namespace)
    changes.load_batch(spark, lines, files, songs, plays, namespace)
    got = {r.songplay_id: (r.start_time, r.song_id) for r in spark.table(plays).collect()}
    assert sorted(got) == [40, 41, 42, 43, 44] and got[40] == (1, None) and got[41] == (BASE_TS, song()["song_id"])
    assert sorted(map(str, (got[k] for k in (42, 43, 44)))) == sorted(map(str, [(BASE_TS + 1, "SONEW0"), (BASE_TS + 1, "SONEW1"), (BASE_TS + 2, None)]))
    tables = [plays, songs, *[f"{namespace}.quarantine_{t}" for t in ("events", "songs", "plays")]]
    before = [contents(spark, t) for t in tables]
    assert [len(rows) for rows in before[2:]] == [1, 1, 1]
    changes.load_batch(spark, lines, files, songs, plays, namespace)
    assert [contents(spark, t) for t in tables] == before


def test_late_songs_fill_stored_plays_which_keep_their_keys(spark, stored):
    namespace, songs = stored
    plays = f"{namespace}.songplays"
    warehouse.create_keyed_table(spark, plays, changes.REPAIRABLE)
    rows = spark.sql("""SELECT id AS songplay_id, id AS start_time, '7' AS user_id, 'free' AS level, CASE WHEN id = 1 THEN 'OLD' END AS song_id,
        CASE WHEN id = 1 THEN 'ART' END AS artist_id, '1' AS session_id, 'x' AS location, 'y' AS user_agent,
        CASE WHEN id = 3 THEN 'Unknown' ELSE 'Song A' END AS song, CAST(200.5 AS decimal(9,5)) AS length, false AS backfilled, id AS play FROM range(1, 4)""")
    warehouse.merge_keyed(spark, plays, rows, lambda current, batch: batch, "play")
    spark.sql(f"INSERT INTO {songs} SELECT 'SOLATE', title, 'ARLATE', year, duration, 'file', {warehouse.KEY_BUCKET} FROM {songs}")
    changes.repair_plays(spark, plays, songs)
    got = sorted((r.songplay_id, r.start_time, r.song_id or "", r.backfilled) for r in spark.table(plays).collect())
    assert got == [(1, 1, "OLD", False), (2, 2, "SOLATE", True), (3, 3, "", False), (4, 2, song()["song_id"], True)]
    before = contents(spark, plays)
    changes.repair_plays(spark, plays, songs)
    assert contents(spark, plays) == before


def test_erased_users_are_in_no_stored_file(spark):
    namespace = fresh_namespace(spark, "erased")
    bodies = [line(userId=i % 9, ts=BASE_TS + i) for i in range(60)] + [line(userId=""), line(userId="", firstName=None, lastName=None), "{", " "]
    lines, table = changes.owned_lines(lines_frame(spark, bodies)), f"{namespace}.log_lines"
    changes.store_by_owner(lines, table, F.col("user").cast("bigint"), F.col("personal"))
    users = spark.createDataFrame([(3,), (8,), (3,), (77,)], "owner bigint")
    gone = sum(i % 9 in (3, 8) for i in range(60)) + 2  # and a named line without an id, and a broken one
    assert changes.erase(spark, table, users) == (64, gone, 64 - gone)
    files = spark.read.parquet(warehouse.table_location(spark, table)).collect()
    assert len(files) == 64 - gone and not [r for r in files if r.owner in (3, 8) or r.unclear]
    assert sorted(r.body for r in files) == sorted(b for i, b in enumerate(bodies) if i not in (60, 62) and (i > 59 or i % 9 not in (3, 8)))
    assert changes.erase(spark, table, users) == (64 - gone, 0, 64 - gone)
