"""Plays matched to songs by similar names, and ordered scans over rows without a key."""

from pyspark.sql import functions as F

from encore.operators.ordered import lag_within
from encore.plans.fuzzy import fuzzy_matches

EVENTS = "page string, ts long, userid string, sessionid int, iteminsession int, song string, length double, artist string"
CATALOG = "song_id string, title string, duration double, artist_name string"


def test_featured_artist_is_cut_at_the_literal_word(spark):
    catalog = spark.createDataFrame([("S1", "One", 10.0, "Band feat. Guest"), ("S2", "Two", 10.0, "Band feats Bar")], CATALOG)
    events = spark.createDataFrame([
        ("NextSong", 1, "7", 1, 0, "One", 10.0, "Band"), ("NextSong", 2, "7", 1, 1, "Two", 10.0, "Band")], EVENTS)
    assert {(r["ts"], r["song_id"]) for r in fuzzy_matches(events, catalog).collect()} == {(1, "S1"), (2, None)}


def test_a_matched_play_has_no_row_without_a_song(spark):
    catalog = spark.createDataFrame([("S1", "One", 10.0, "Band")], CATALOG)
    same = ("NextSong", 1, "7", 1, 0)
    events = spark.createDataFrame([(*same, "One", 10.0, "Band"), (*same, "One", 99.0, "Band")], EVENTS)
    assert [r["song_id"] for r in fuzzy_matches(events, catalog).collect()] == ["S1"]


def test_previous_row_is_found_across_days_for_a_missing_user(spark):
    rows = spark.createDataFrame([(None, 1, 0, "a"), (None, 2, 1, "b"), (7, 3, 1, "c")], "user int, ts int, day int, song string")
    got = lag_within(rows, ["user"], ["ts"], ["song"], "day").select("ts", F.col("prev_song")).collect()
    assert {tuple(r) for r in got} == {(1, None), (2, "a"), (3, None)}
