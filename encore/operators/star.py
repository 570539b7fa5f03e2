"""Star-schema builders over the staging tables.

Inputs use the staging column names (``staging_events``: artist, auth,
firstName, ..., userId int, length DECIMAL(9,5); ``staging_songs``: artist_id,
..., duration DECIMAL(9,5)). Declared keys are not enforced, so the builders
keep what the warehouse keeps: a user on two levels has two rows, identical
catalog records give identical song rows, equal play times repeat in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import with_surrogate_key
from encore.functions.text import PLAY_PAGE
from encore.functions.timeparts import as_float32_ms, calendar_columns
from encore.operators.skew import salted_join
from encore.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

FACT_ORDER = [c for c in SONGPLAYS.names if c != "songplay_id"]


def plays(events: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Song-play events: page exactly 'NextSong' (case-sensitive)."""
    return events.where(F.col("page") == page)


def titled_plays(events: DataFrame) -> DataFrame:
    """Plays that carry a song title; only these can enter the fact."""
    return plays(events).where(F.col("song").isNotNull())


def users(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) among plays with a user."""
    return (
        plays(events)
        .where(F.col("userId").isNotNull())
        .select(
            F.col("userId").cast("int").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender", "level",
        )
        .distinct()
        .select(*USERS.names)
    )


def songs(catalog: DataFrame) -> DataFrame:
    """One row per catalog record, repeats kept, duration as DECIMAL(9,5)."""
    return catalog.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
        F.col("duration").cast("decimal(9,5)").alias("duration"),
    ).select(*SONGS.names)


def artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute tuples among catalog records with an artist id."""
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id", F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").cast("float").alias("latitude"),
            F.col("artist_longitude").cast("float").alias("longitude"),
        )
        .distinct()
        .select(*ARTISTS.names)
    )


def time(events: DataFrame, ts_precision: str = "exact") -> DataFrame:
    """Start time and calendar fields for every play, repeats kept.

    ``ts_precision='float32'`` first rounds the time to a 4-byte float, the way
    a REAL column stores it; the calendar fields then follow the rounded value.
    """
    if ts_precision not in ("exact", "float32"):
        raise ValueError(f"unknown ts_precision {ts_precision!r}")
    ts = F.col("ts").cast("bigint")
    start = as_float32_ms(ts) if ts_precision == "float32" else ts
    return (
        plays(events)
        .select(start.alias("start_time"))
        .select("start_time", *calendar_columns("start_time"))
        .select(*TIME.names)
    )


def match_songs(titled: DataFrame, song_rows: DataFrame) -> DataFrame:
    """Each titled play left-joined to every song row with its title and duration.

    k matching rows give k rows; no match (or a NULL length) gives one row with
    NULL song columns. Play popularity is heavily skewed (a hit can hold a
    large share of all plays), so the join salts the hot (title, length)
    keys found on a sample; the catalog grows with the data, so it is never
    forced into a broadcast.
    """
    songs_side = song_rows.select("title", "duration", "song_id", "artist_id")
    return salted_join(titled, songs_side, ["song", "length"], ["title", "duration"], how="left")


def songplays_unkeyed(events: DataFrame, song_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fact rows without their generated key, with the columns of ``events`` named in ``keep``."""
    matched = match_songs(
        titled_plays(events).select(
            "ts", "userId", "level", "song", "length", "sessionId", "location", "userAgent",
            *[c for c in keep if c not in ("song", "length")]
        ),
        song_rows,
    )
    return matched.select(
        F.col("ts").cast("bigint").alias("start_time"),
        F.col("userId").cast("int").cast("string").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"), *keep,
    )


def songplays(events: DataFrame, song_rows: DataFrame, first_key: int = 1) -> DataFrame:
    """The song-play fact with a dense key in time order (ties broken by every column)."""
    return with_surrogate_key(
        songplays_unkeyed(events, song_rows), "songplay_id", FACT_ORDER, start=first_key
    ).select(*SONGPLAYS.names)


# A dimension is broadcast only when it has at most this many rows (a few MB).
BROADCAST_MAX_ROWS = 200_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a dimension to the fact, broadcasting it only when its size is checked small.

    The dimension's rows are counted first (one cheap job over a small
    table); above ``max_rows`` the join is left to Catalyst and AQE, which
    shuffle both sides, so the broadcast never grows with the data.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return fact.join(F.broadcast(dim) if small else dim, on, how)
