"""Tolerant matching of logged plays to catalog songs, a repair of the exact match.

Text is normalized by Unicode NFKC, case folding, trimming and collapsing
white space. Spark has no Unicode normalization, so that step is an
Arrow-batched pandas UDF, and it is applied to distinct texts only (titles
and artist names), never to every play.

The join runs on distinct match keys: plays are first reduced to distinct
(title, length, artist) keys, the keys are normalized and joined to the
catalog on the normalized title and filtered by the length tolerance and the
artist rule, and the resulting key-to-song table is joined back to the plays
once, with hot titles salted. A hot title's millions of plays therefore meet
the catalog once, and its join-back is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import PLAY_PAGE, normalize_text, user_id_int
from encore.operators.skew import salted_join
from encore.sources.tables import listen_events, song_catalog

LENGTH_TOLERANCE = "0.0001"
FEATURING = " feat. "


def normalized(values: DataFrame, column: str, out: str) -> DataFrame:
    """(column, out) for each distinct non-NULL value of ``column``."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.select(column, normalize_text(F.col(column)).alias(out))


def _precise(c: str):
    return F.col(c).cast("decimal(24,10)")


# Stands in for NULL in join keys, so NULL artists and lengths join like values.
_ABSENT = "\u0000"


def fuzzy_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(ts, user_id, session_id, item_in_session, song_id) per titled play and matched song."""
    plays = (events.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull())
             .select("ts", user_id_int("userid").alias("user_id"),
                     F.col("sessionid").alias("session_id"),
                     F.col("iteminsession").alias("item_in_session"), "song", "length", "artist")
             .distinct())

    # All matching happens on distinct (title, length, artist) keys of the plays.
    keys = plays.select("song", "length", "artist").distinct()
    keys_n = (keys.join(normalized(keys, "song", "song_n"), "song")
              .join(normalized(keys, "artist", "artist_n"), "artist", "left"))

    songs = catalog.select("song_id", "title", "duration", "artist_name").distinct()
    names = normalized(songs, "artist_name", "name_n").withColumn(
        "feat_n", F.substring_index("name_n", FEATURING, 1))
    songs_n = (songs.join(normalized(songs, "title", "title_n"), "title")
               .join(names, "artist_name", "left")
               .select("song_id", "title_n", "duration", "name_n", "feat_n"))

    close = (F.abs(_precise("length") - _precise("duration"))
             <= F.lit(LENGTH_TOLERANCE).cast("decimal(24,10)"))
    artist_ok = (F.col("artist_n").isNull() | (F.col("artist_n") == F.col("name_n"))
                 | (F.col("artist_n") == F.col("feat_n")))
    key_songs = (keys_n.join(songs_n, keys_n["song_n"] == songs_n["title_n"])
                 .where(close & F.coalesce(artist_ok, F.lit(False)))
                 .select(F.col("song").alias("k_song"),
                         F.coalesce(F.col("length").cast("string"), F.lit(_ABSENT)).alias("k_length"),
                         F.coalesce(F.col("artist"), F.lit(_ABSENT)).alias("k_artist"), "song_id")
                 .distinct())

    # One join of the plays, salted on hot titles, back to their key's matches.
    keyed_plays = plays.select(
        "ts", "user_id", "session_id", "item_in_session", "song",
        F.coalesce(F.col("length").cast("string"), F.lit(_ABSENT)).alias("p_length"),
        F.coalesce(F.col("artist"), F.lit(_ABSENT)).alias("p_artist"))
    # Hot keys are looked for in the raw titled plays, so the play deduplication
    # above is not computed an extra time just to sample it.
    raw_keys = events.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull()).select(
        "song", F.coalesce(F.col("length").cast("string"), F.lit(_ABSENT)).alias("p_length"),
        F.coalesce(F.col("artist"), F.lit(_ABSENT)).alias("p_artist"))
    matched = salted_join(keyed_plays, key_songs, ["song", "p_length", "p_artist"],
                          ["k_song", "k_length", "k_artist"], how="left", sample_from=raw_keys)
    # Rows that agree in these four columns can differ in title, length or artist: one match is enough.
    any_match = F.max("song_id").over(Window.partitionBy("ts", "user_id", "session_id", "item_in_session"))
    return (matched.select("ts", "user_id", "session_id", "item_in_session", "song_id").distinct()
            .withColumn("_match", any_match).where(F.col("song_id").isNotNull() | F.col("_match").isNull()).drop("_match"))


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled plays matched to catalog songs despite case, blanks, small length gaps, spelling."""
    return fuzzy_matches(listen_events(spark, data_dir), song_catalog(spark, data_dir))
