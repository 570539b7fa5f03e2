"""Keyed merges: any split into batches gives the same table, and re-merging changes nothing."""

from __future__ import annotations

import json
from decimal import Decimal

from encore.plans import merges, warehouse
from encore.plans.users import LATEST_USERS_COLUMNS, merge_latest
from encore.session import fresh_namespace

from oracle import multiset
from rows import files_frame, song


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, LATEST_USERS_COLUMNS)


# Made-up user rows: (user_id, first, last, gender, level, last_seen).
ROWS = [(1, "Ada", "L", "F", "free", 10), (1, "Ada", "L", "F", "paid", 20),
        (2, "Bo", "K", "M", "free", 5), (2, "Bo", "K", "M", "paid", 5),
        (3, None, "Z", "F", "free", 7), (1, "Ada", "L", "F", "free", 20)]


def _merged(spark, batches, buckets=4):
    table = f"{fresh_namespace(spark, 'merge')}.users"
    warehouse.create_keyed_table(spark, table, LATEST_USERS_COLUMNS)
    for batch in batches:
        warehouse.merge_keyed(spark, table, _snapshots(spark, batch), merge_latest, "user_id",
                              buckets=buckets)
    return table, {r["user_id"]: tuple(r) for r in spark.table(table).drop("_bucket").collect()}


def test_latest_users_any_split(spark):
    _, whole = _merged(spark, [ROWS])
    _, split = _merged(spark, [ROWS[4:], ROWS[:2], ROWS[2:4]])
    assert whole == split
    assert whole[1] == (1, "Ada", "L", "F", "paid", 20)
    assert whole[2][4] == "paid"


def test_remerge_changes_nothing_and_untouched_buckets_stay(spark):
    table, first = _merged(spark, [ROWS], buckets=8)
    files_before = {r[0] for r in spark.sql(f"SELECT input_file_name() FROM {table}").collect()}
    warehouse.merge_keyed(spark, table, _snapshots(spark, [ROWS[4]]), merge_latest, "user_id",
                          buckets=8)
    after = {r["user_id"]: tuple(r) for r in spark.table(table).drop("_bucket").collect()}
    assert after == first
    files_after = {r[0] for r in spark.sql(f"SELECT input_file_name() FROM {table}").collect()}
    # Only the bucket of user 3 was rewritten.
    assert len(files_before - files_after) == 1


def test_song_files_win_over_catalog(spark):
    table = f"{fresh_namespace(spark, 'songs')}.songs"
    warehouse.create_keyed_table(spark, table, merges.SONGS_MERGED_COLUMNS)
    catalog = spark.createDataFrame(
        [("SO1", "Old", "AR1", 1999, Decimal("100"), "catalog"),
         ("SO2", "Keep", "AR2", 2000, Decimal("50"), "catalog")],
        merges.SONGS_MERGED_COLUMNS)
    warehouse.merge_keyed(spark, table, catalog, merges.merge_songs, "song_id")
    files = files_frame(spark, [json.dumps(song(song_id="SO1", title="New A")),
                                json.dumps(song(song_id="SO1", title="New B")),
                                json.dumps(song(song_id="SO3", title="Fresh")),
                                "{broken"])
    namespace = fresh_namespace(spark, "songs_q")
    once = merges.upsert_songs(spark, table, files, namespace).collect()
    twice = merges.upsert_songs(spark, table, files, namespace).collect()
    assert multiset(once) == multiset(twice)
    assert [(r["file"], r["body"]) for r in spark.table(f"{namespace}.quarantine_songs").collect()] == [
        (files.where("body = '{broken'").first()["file"], "{broken")]
    got = {r["song_id"]: (r["title"], r["source"]) for r in once}
    # TR0001 sorts after TR0000, so "New B" wins.
    assert got == {"SO1": ("New B", "file"), "SO2": ("Keep", "catalog"), "SO3": ("Fresh", "file")}


def test_latest_users_from_the_log_in_batches(spark, tiny):
    from pyspark.sql import functions as F

    from encore.plans.users import user_snapshots
    from encore.sources.tables import listen_events

    snaps = user_snapshots(listen_events(spark, tiny))
    cuts = snaps.select(F.percentile_approx("last_seen", [0.3, 0.7])).first()[0]
    parts = [snaps.where(F.col("last_seen") < cuts[0]),
             snaps.where((F.col("last_seen") >= cuts[0]) & (F.col("last_seen") < cuts[1])),
             snaps.where(F.col("last_seen") >= cuts[1])]

    def merged(batches):
        table = f"{fresh_namespace(spark, 'latest_log')}.users"
        warehouse.create_keyed_table(spark, table, LATEST_USERS_COLUMNS)
        for batch in batches:
            warehouse.merge_keyed(spark, table, batch, merge_latest, "user_id", buckets=8)
        return multiset(spark.table(table).drop("_bucket").collect())

    whole = merged([snaps])
    assert merged([parts[2], parts[0], parts[1]]) == whole
    assert merged([snaps, parts[1]]) == whole
