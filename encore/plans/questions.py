"""The three session and listener questions, answered from the staged log.

They read the plays in the log itself: the star keeps no item position and no
title for unmatched plays, so it cannot answer them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import PLAY_PAGE, has_user, user_id_int
from encore.sources.tables import listen_events

SONG_AT_SESSION_ITEM_SQL = """
SELECT artist, song, CAST(length AS DECIMAL(9,5)) AS length
FROM listen_events
WHERE page = 'NextSong' AND sessionid = {session_id} AND iteminsession = {item}
"""

SESSION_PLAYLIST_SQL = """
SELECT iteminsession AS item_in_session, artist, song, firstname AS first_name,
       lastname AS last_name
FROM listen_events
WHERE page = 'NextSong' AND CAST(NULLIF(userid, '') AS INTEGER) = {user_id}
  AND sessionid = {session_id}
ORDER BY iteminsession
"""

MOST_PLAYED_TITLE_SQL = """
SELECT song FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL
GROUP BY song ORDER BY count(*) DESC, song LIMIT 1
"""

SONG_LISTENERS_SQL = f"""
SELECT DISTINCT CAST(userid AS INTEGER) AS user_id, firstname AS first_name,
       lastname AS last_name
FROM listen_events
WHERE page = 'NextSong' AND NULLIF(userid, '') IS NOT NULL
  AND song = ({MOST_PLAYED_TITLE_SQL})
"""


def song_at(events: DataFrame, session_id: int, item: int) -> DataFrame:
    """Artist, title and length of the play at one position of one session."""
    return events.where(
        (F.col("page") == PLAY_PAGE) & (F.col("sessionid") == session_id)
        & (F.col("iteminsession") == item)
    ).select("artist", "song", F.col("length").cast("decimal(9,5)").alias("length"))


def playlist(events: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """What one user heard in one session, in session order, with the user's name."""
    return events.where(
        (F.col("page") == PLAY_PAGE) & (user_id_int("userid") == user_id)
        & (F.col("sessionid") == session_id)
    ).select(
        F.col("iteminsession").alias("item_in_session"), "artist", "song",
        F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
    ).orderBy("item_in_session")


def listeners(events: DataFrame, title: str | None) -> DataFrame:
    """Every user with a play of exactly ``title``, once per (id, first name, last name)."""
    return events.where(
        (F.col("page") == PLAY_PAGE) & has_user("userid") & (F.col("song") == F.lit(title))
    ).select(
        user_id_int("userid").alias("user_id"), F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
    ).distinct()


def most_played_title(events: DataFrame) -> str | None:
    """The title with the most plays (ties: the smallest title); a distributed top-1."""
    row = (events.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull())
           .groupBy("song").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("song")).limit(1).collect())
    return row[0]["song"] if row else None


def song_at_session_item(spark: SparkSession, data_dir: str, session_id: int = 338,
                         item: int = 4) -> DataFrame:
    """What was heard at one position of one session: artist, title and length of that play."""
    return song_at(listen_events(spark, data_dir), session_id, item)


def session_playlist(spark: SparkSession, data_dir: str, user_id: int = 10,
                     session_id: int = 182) -> DataFrame:
    """What one user heard in one session, in session order, with the user's name."""
    return playlist(listen_events(spark, data_dir), user_id, session_id)


def song_listeners(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Who listened to a title (by default the most played one): every user with a play of it."""
    events = listen_events(spark, data_dir)
    return listeners(events, title if title is not None else most_played_title(events))
