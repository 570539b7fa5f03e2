"""Behaviour models: features are exact aggregates; outputs cover every eligible user."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.models import behaviour

from rows import BASE_TS


def _events(spark):
    # Made-up log rows for three users.
    rows = []
    for uid, level, n in (("1", "free", 5), ("2", "paid", 3), ("3", "free", 2)):
        for i in range(n):
            rows.append((uid, BASE_TS + i * 60_000, "NextSong", level, int(uid), 180.0))
    rows.append(("2", BASE_TS + 3_600_000, "Thumbs Up", "paid", 2, None))
    rows.append(("", BASE_TS, "Home", "free", 9, None))
    return spark.createDataFrame(
        rows, "userid string, ts bigint, page string, level string, sessionid int, length double")


def test_user_features_are_exact(spark):
    feats = {r["user_id"]: r for r in behaviour.user_features(_events(spark)).collect()}
    assert sorted(feats) == [1, 2, 3]
    assert feats[1]["plays"] == 5 and feats[1]["listen_hours"] == 5 * 180.0 / 3600.0
    assert feats[2]["page_thumbs_up"] == 1 and feats[2]["paid_share"] == 1.0
    assert feats[3]["plays_per_session"] == 2.0


def test_recommendations_skip_played_songs(spark):
    fact = spark.createDataFrame(
        [("u1", "A"), ("u1", "A"), ("u1", "B"), ("u2", "C")], "user_id string, song_id string")
    neighbours = spark.createDataFrame(
        [("A", "B", 5), ("A", "C", 2), ("B", "D", 1), ("C", "A", 2)],
        "song_id string, other_song_id string, together bigint")
    got = sorted((r["user_id"], r["song_id"], r["score"], r["rank"])
                 for r in behaviour.recommend_songs(fact, neighbours, k=5).collect())
    assert got == [("u1", "C", 4.0, 1), ("u1", "D", 1.0, 2), ("u2", "A", 2.0, 1)]


def test_segments_cover_every_user(spark, small):
    seg = behaviour.listener_segments(spark, small)
    users = (spark.read.parquet(f"{small}/listen_events.parquet").where("userid <> ''")
             .select("userid").distinct().count())
    assert seg.count() == users
    assert seg.select(F.max("segment")).first()[0] < behaviour.SEGMENTS
