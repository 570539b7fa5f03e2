"""Approximate and graph jobs against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from encore.functions.text import has_user, user_id_int
from encore.functions.timeparts import utc_date
from encore.plans import artists, fuzzy, sketches
from encore.plans.reports import sessions
from encore.plans.star import build_songplays_unkeyed
from encore.sources.tables import listen_events


def test_listeners_per_song_within_tolerance(spark, small):
    events = listen_events(spark, small)
    est = sketches.listeners_per_song(events).toPandas().set_index("song")["listeners_est"]
    plays = events.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & has_user("userid"))
    exact = (plays.groupBy("song").agg(F.countDistinct(user_id_int("userid")).alias("n"))
             .toPandas().set_index("song")["n"])
    assert set(est.index) == set(exact.index)
    err = (est[exact.index] - exact).abs() / exact
    assert (err <= 0.05).mean() >= 0.99 and (err <= 0.15).all()
    assert (est[exact[exact == 1].index] == 1).all()


def test_listeners_of_crowded_titles_within_tolerance(spark):
    crowds = [1, 2, 100, 1500, 3000, 40_000]
    plays = spark.range(max(crowds)).select(
        F.lit("NextSong").alias("page"), F.col("id").cast("string").alias("userid"),
        F.explode(F.array(*[F.lit(n) for n in crowds])).alias("crowd")).where("id < crowd")
    events = plays.select("page", "userid", F.col("crowd").cast("string").alias("song")).repartition(7)
    got = {int(r["song"]): r["listeners_est"] for r in sketches.listeners_per_song(events.union(events)).collect()}
    assert set(got) == set(crowds) and got[1] == 1
    assert all(abs(got[n] - n) <= 0.05 * n for n in crowds)


def test_daily_users_within_three_percent(spark, small):
    events = listen_events(spark, small)
    got = {r["day"]: r["users_est"] for r in sketches.approx_daily_active_users(spark, small).collect()}
    rows = events.where(has_user("userid"))
    exact = {r["day"]: r["n"] for r in rows.groupBy(utc_date("ts").alias("day"))
             .agg(F.countDistinct("userid").alias("n")).collect()}
    exact[None] = rows.select("userid").distinct().count()
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_session_quantiles_rank_within_half_percent(spark, small):
    events = listen_events(spark, small)
    per = sessions(events).select("plays", (F.col("last_ts") - F.col("first_ts")).alias("span_ms"))
    values = per.toPandas()
    n = len(values)
    for r in sketches.approx_session_quantiles(spark, small).collect():
        col = np.sort(values[r["measure"]].to_numpy(dtype=float))
        target = math.ceil(r["q"] * n)
        lo = np.searchsorted(col, r["value"], "left") + 1
        hi = np.searchsorted(col, r["value"], "right")
        assert r["value"] in set(col)
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_heavy_hitters_bounds(spark, small):
    events = listen_events(spark, small)
    titled = events.where((F.col("page") == "NextSong") & F.col("song").isNotNull())
    exact = titled.groupBy("song").count().toPandas().set_index("song")["count"]
    total = exact.sum()
    got = sketches.heavy_hitters(titled).toPandas().set_index("song")["plays_est"]
    assert set(exact[exact >= 0.006 * total].index) <= set(got.index)
    assert not set(exact[exact < 0.004 * total].index) & set(got.index)
    assert ((got - exact[got.index]).abs() <= 0.001 * total).all()


def test_heavy_hitters_with_few_counters_and_many_partitions(spark):
    titles = ["hot"] * 500 + ["warm"] * 200 + [f"cold{i}" for i in range(300)]
    df = spark.createDataFrame(pd.DataFrame({"song": titles})).repartition(7)
    got = sketches.heavy_hitters(df, share=0.1, k=9).toPandas().set_index("song")["plays_est"]
    assert set(got.index) == {"hot", "warm"}
    assert 500 - 1000 / 10 <= got["hot"] <= 500 and 200 - 1000 / 10 <= got["warm"] <= 200


def test_similarity_finds_every_close_pair(spark, small):
    fact = build_songplays_unkeyed(spark, small)
    listens = artists.listener_sets(fact).toPandas()
    sets = listens.groupby("artist_id")["user_id"].apply(set).to_dict()
    big = sorted(a for a, s in sets.items() if len(s) >= 20)
    exact = {}
    for i, a in enumerate(big):
        for b in big[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            exact[(a, b)] = j
    got = {(r["artist_a"], r["artist_b"]): r["jaccard_est"]
           for r in artists.similar_artists(fact).collect()}
    assert {p for p, j in exact.items() if j >= 0.6} <= set(got)
    assert all(exact[p] >= 0.4 and abs(exact[p] - j) <= 0.1 for p, j in got.items())


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    ids = ["a", "b", "c", "d", "e"]  # e has no edges at all, d no inbound, e no outbound
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["rank"] for r in artists.pagerank(
        nodes, spark.createDataFrame(edges, "src string, dst string, w double")).collect()}
    n = len(ids)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[ids.index(d), ids.index(s)] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(500):
        spread = np.where(out > 0, 0, r).sum()
        r = (0.15 / n + 0.85 * spread / n
             + 0.85 * (m / np.where(out > 0, out, 1)) @ np.where(out > 0, r, 0))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[i] - r[k]) < 1e-9 for k, i in enumerate(ids))


def test_transition_edges_follow_session_order(spark):
    rows = [("s1", "1", 3, "B"), ("s1", "1", 1, "A"), ("s1", "1", 2, None), ("s1", "1", 4, "A"),
            ("s1", "1", 5, "C"), ("s1", "1", 5, "B"), ("s2", "1", 1, "C"), ("s2", "1", 2, "A")]
    fact = spark.createDataFrame(rows, "session_id string, user_id string, start_time bigint, artist_id string")
    got = sorted((r["src"], r["dst"], r["w"]) for r in artists.transition_edges(fact).collect())
    # s1 order: A, NULL, B, A, B, C (ties on time ordered by artist).
    assert got == [("A", "B", 1.0), ("B", "A", 1.0), ("B", "C", 1.0), ("C", "A", 1.0)]


def test_fuzzy_match_rules(spark):
    # Made-up plays and catalog rows.
    events = spark.createDataFrame([
        (1, "7", 1, 0, "NextSong", "  Song   ONE ", 200.00005, "The Band"),
        (2, "7", 1, 1, "NextSong", "song one", 200.0002, "The Band"),       # length too far
        (3, "7", 1, 2, "NextSong", "Song One", 200.0, "Other"),             # wrong artist
        (4, "", 2, 0, "NextSong", "Song One", 200.0, None),                 # no artist: any
        (5, "8", 3, 0, "NextSong", "Ｓｏｎｇ Two", 99.0, "Solo Act"),       # full-width text
        (6, "8", 3, 1, "Home", None, None, None),
    ], "ts bigint, userid string, sessionid int, iteminsession int, page string, song string, "
       "length double, artist string")
    catalog = spark.createDataFrame([
        ("S1", "Song One", 200.0, "the band"),
        ("S1", "Song One", 200.0, "the band"),
        ("S2", "Song One", 200.0, "The Band feat. Guest"),
        ("S3", "Song Two", 99.0, "Solo Act feat. Someone"),
    ], "song_id string, title string, duration double, artist_name string")
    got = sorted((r["ts"], r["song_id"] or "") for r in fuzzy.fuzzy_matches(events, catalog).collect())
    assert got == [(1, "S1"), (1, "S2"), (2, ""), (3, ""), (4, "S1"), (4, "S2"), (5, "S3")]
