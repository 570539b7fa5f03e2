"""Readers for the landed Parquet tables and their mapping to staging columns.

``listen_events`` is the app log already typed by the landing job, with the
log's keys in lower case; ``song_catalog`` is the typed song catalog. The star
builders speak the staging tables' column names and types, so the two
``staged_*`` functions rename and cast (user id text to int, lengths and
durations to DECIMAL(9,5) rounded half up).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import user_id_int
from encore.tables import STAGING_EVENTS, STAGING_SONGS

LISTEN_EVENTS = "listen_events"
SONG_CATALOG = "song_catalog"
LOG_LINES = "log_lines"
SONG_FILES = "song_files"
SONGPLAY_HISTORY = "songplay_history"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTEN_EVENTS)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONG_CATALOG)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONG_FILES)


def songplay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONGPLAY_HISTORY)


def staged_events(events: DataFrame) -> DataFrame:
    """listen_events in the 18 staging_events columns and types."""
    return events.select(
        F.col("artist"), F.col("auth"), F.col("firstname").alias("firstName"),
        F.col("gender"), F.col("iteminsession").cast("int").alias("itemInSession"),
        F.col("lastname").alias("lastName"),
        F.col("length").cast("decimal(9,5)").alias("length"), F.col("level"),
        F.col("location"), F.col("method"), F.col("page"),
        F.col("registration").cast("double").alias("registration"),
        F.col("sessionid").cast("int").alias("sessionId"), F.col("song"),
        F.col("status").cast("int").alias("status"), F.col("ts").cast("bigint").alias("ts"),
        F.col("useragent").alias("userAgent"), user_id_int("userid").alias("userId"),
    ).select(*STAGING_EVENTS.names)


def staged_songs(catalog: DataFrame) -> DataFrame:
    """song_catalog in the 10 staging_songs columns and types."""
    return catalog.select(
        F.col("artist_id"), F.col("artist_latitude").cast("float").alias("artist_latitude"),
        F.col("artist_location"),
        F.col("artist_longitude").cast("float").alias("artist_longitude"),
        F.col("artist_name"), F.col("duration").cast("decimal(9,5)").alias("duration"),
        F.col("num_songs").cast("int").alias("num_songs"), F.col("song_id"),
        F.col("title"), F.col("year").cast("int").alias("year"),
    ).select(*STAGING_SONGS.names)


def staged_event_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(staging_events, staging_songs) stand-ins built from the landed tables."""
    return (staged_events(listen_events(spark, data_dir)),
            staged_songs(song_catalog(spark, data_dir)))
