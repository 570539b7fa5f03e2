"""The load pipeline on small clean inputs: append arithmetic, replace safety, layout."""

from __future__ import annotations

import json

import pytest

from encore.plans import pipeline, staging, warehouse
from encore.session import fresh_namespace
from encore.sources.tables import log_lines
from encore.tables import ALL_TABLES

from rows import BASE_TS, files_frame, line, lines_frame, song


@pytest.fixture()
def clean_inputs(spark):
    songs = [json.dumps(song()),
             json.dumps(song(song_id="SOTEST0000000000B2", title="Song B", duration=180.0))]
    events = [line(ts=BASE_TS + i * 1000, itemInSession=i, song=title, length=length)
              for i, (title, length) in enumerate([("Song A", 200.5), ("Song B", 180.0),
                                                   ("Unknown", 10.0), ("Song A", 200.5)])]
    events.append(line(ts=BASE_TS + 9000, page="Home", song=None, length=None))
    return files_frame(spark, songs), lines_frame(spark, events)


def test_two_appends_multiply_as_expected(spark, clean_inputs):
    files, lines = clean_inputs
    live = fresh_namespace(spark, "twice")
    first = pipeline.run(spark, files, lines, live, mode="append")
    assert all(status == "ok" for _, _, status in first)
    one = pipeline.table_counts(spark, live)
    fact = warehouse.read(spark, live, "songplays")
    one_matched = fact.where("song_id IS NOT NULL").count()
    one_unmatched = fact.where("song_id IS NULL").count()
    pipeline.run(spark, files, lines, live, mode="append")
    two = pipeline.table_counts(spark, live)
    for table in ("staging_events", "staging_songs", "users", "artists"):
        assert two[table] == 2 * one[table], table
    for table in ("songs", "time"):
        assert two[table] == 3 * one[table], table
    fact = warehouse.read(spark, live, "songplays")
    assert fact.where("song_id IS NULL").count() == 3 * one_unmatched
    assert fact.where("song_id IS NOT NULL").count() == 7 * one_matched
    ids = fact.select("songplay_id")
    assert ids.distinct().count() == ids.count() == two["songplays"]
    assert sorted(r[0] for r in ids.collect()) == list(range(1, two["songplays"] + 1))


def test_replace_keeps_the_old_warehouse_when_a_check_fails(spark, clean_inputs):
    files, lines = clean_inputs
    live = fresh_namespace(spark, "replace")
    assert all(s == "ok" for _, _, s in pipeline.run(spark, files, lines, live))
    before = pipeline.table_counts(spark, live)
    # A titled play without a user id breaks NOT NULL on songplays.user_id.
    broken = lines.unionByName(lines_frame(spark, [line(userId="", ts=BASE_TS + 5)]).selectExpr(
        "file", "line_no + 100 AS line_no", "body"))
    steps = pipeline.run(spark, files, broken, live)
    assert dict((n, s) for n, _, s in steps)["songplays"] == "failed"
    assert pipeline.table_counts(spark, live) == before


def test_replace_swaps_in_new_tables(spark, clean_inputs):
    files, lines = clean_inputs
    live = fresh_namespace(spark, "swap")
    pipeline.run(spark, files, lines, live)
    pipeline.run(spark, files, lines.limit(2), live)
    assert pipeline.table_counts(spark, live)["staging_events"] == 2


def test_stored_files_are_sorted(spark, clean_inputs):
    files, lines = clean_inputs
    live = fresh_namespace(spark, "sorted")
    pipeline.run(spark, files, lines, live, mode="append")
    for table, key in (("time", "start_time"), ("songplays", "start_time"), ("songs", "year")):
        assert pipeline.stored_sorted(spark, warehouse.qualified(live, table), key)
    unsorted = fresh_namespace(spark, "unsorted")
    spark.createDataFrame([(3,), (1,), (2,)], "k int").coalesce(1).write.saveAsTable(f"{unsorted}.t")
    assert not pipeline.stored_sorted(spark, f"{unsorted}.t", "k")


def test_publish_and_reset_delete_nothing(spark, clean_inputs):
    files, lines = clean_inputs
    live = fresh_namespace(spark, "keep")
    # A managed table someone else made under one of the warehouse's names.
    spark.createDataFrame([(1, "x", "y", "F", "free")], "user_id int, first_name string, "
                          "last_name string, gender string, level string").write.saveAsTable(
        f"{live}.users")
    assert all(s == "ok" for _, _, s in pipeline.run(spark, files, lines, live))
    names = [t.name for t in spark.catalog.listTables(live)]
    aside = [n for n in names if n.startswith("users_replaced_")]
    assert len(aside) == 1 and spark.table(f"{live}.{aside[0]}").count() == 1
    loaded = pipeline.table_counts(spark, live)
    warehouse.reset(spark, live)
    assert all(n == 0 for n in pipeline.table_counts(spark, live).values())
    assert loaded["songplays"] > 0


def test_rerun_over_rows_that_pass_every_check(spark, tiny):
    got = {r.table_name: r.row_count for r in pipeline.etl_rerun_append(spark, tiny).collect()}
    lines = staging.loaded_lines(staging.complete_lines(log_lines(spark, tiny)))
    assert got["staging_events"] == 2 * lines.count() > 0
    assert got["time"] == 3 * lines.where("page = 'NextSong'").count() and got["songplays"] > 0


def test_set_up_drops_all_it_may_and_nothing_else(spark):
    own, other = fresh_namespace(spark, "own"), fresh_namespace(spark, "other")
    for namespace in (own, other):
        spark.range(3).write.saveAsTable(f"{namespace}.undeclared")
    for _ in range(2):
        warehouse.set_up(spark, own)
        assert {t.name for t in spark.catalog.listTables(own)} == {spec.name for spec in ALL_TABLES}
    assert spark.table(f"{other}.undeclared").count() == 3
    spark.sql("CREATE DATABASE elsewhere")  # not made by the library
    spark.range(3).write.saveAsTable("elsewhere.kept")
    with pytest.raises(ValueError, match="kept"):
        warehouse.set_up(spark, "elsewhere")
    assert spark.table("elsewhere.kept").count() == 3
    for _ in range(2):
        warehouse.set_up(spark, "new_warehouse")
        assert all(n == 0 for n in pipeline.table_counts(spark, "new_warehouse").values())
