"""The play filters and calendar functions as jobs over the log.

These expose the building blocks the star builders use, each as a plain
projection over the landed log that Catalyst pushes down to the Parquet scan
(the page filter becomes a pushed ``EqualTo``; only the needed columns are
read). Each has a plain-SQL statement of its result for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import from_epoch_ms, month_name, weekday_name
from encore.operators import star
from encore.sources.tables import listen_events, staged_events

PLAYS_SQL = """
SELECT ts, CAST(NULLIF(userid, '') AS INTEGER) AS user_id, sessionid AS session_id,
       iteminsession AS item_in_session, song
FROM listen_events WHERE page = 'NextSong'
"""

TITLED_PLAYS_SQL = PLAYS_SQL + " AND song IS NOT NULL"

EPOCH_TO_TIMESTAMP_SQL = """
SELECT ts, CAST(epoch_ms(ts) AS TIMESTAMP) AS start_at FROM listen_events WHERE page = 'NextSong'
"""

CALENDAR_PARTS_SQL = """
SELECT ts, hour(epoch_ms(ts)) AS hour, day(epoch_ms(ts)) AS day,
       weekofyear(epoch_ms(ts)) AS week, month(epoch_ms(ts)) AS month, year(epoch_ms(ts)) AS year
FROM listen_events WHERE page = 'NextSong'
"""

CALENDAR_NAMES_SQL = """
SELECT ts, rpad(upper(monthname(epoch_ms(ts))), 9, ' ') AS month_name,
       rpad(upper(dayname(epoch_ms(ts))), 9, ' ') AS weekday_name
FROM listen_events WHERE page = 'NextSong'
"""


def _play_keys(plays: DataFrame) -> DataFrame:
    return plays.select("ts", F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                        F.col("itemInSession").alias("item_in_session"), "song")


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays: log rows whose page is exactly 'NextSong', with their keys and title."""
    return _play_keys(star.plays(staged_events(listen_events(spark, data_dir))))


def filter_titled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that carry a title: the only rows that can enter the song-play fact."""
    return _play_keys(star.titled_plays(staged_events(listen_events(spark, data_dir))))


def _plays_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.plays(listen_events(spark, data_dir)).select("ts")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play's epoch milliseconds as a zone-less timestamp of the UTC wall clock."""
    return _plays_ts(spark, data_dir).select("ts", from_epoch_ms("ts").alias("start_at"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, ISO week, month and calendar year of each play, in UTC."""
    t = from_epoch_ms("ts")
    return _plays_ts(spark, data_dir).select(
        "ts", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), F.weekofyear(t).alias("week"),
        F.month(t).alias("month"), F.year(t).alias("year"))


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case month and weekday names of each play, blank-padded to nine characters."""
    t = from_epoch_ms("ts")
    return _plays_ts(spark, data_dir).select(
        "ts", month_name(t).alias("month_name"), weekday_name(t).alias("weekday_name"))
