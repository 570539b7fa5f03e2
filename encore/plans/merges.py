"""Keyed merges into stored tables: newly arrived song files into the songs table.

Tables that are merged into are Parquet tables partitioned by a hash bucket
of their key (:func:`encore.plans.warehouse.merge_keyed`): a merge reads and
rewrites only the buckets holding keys of the batch, so its cost follows the
batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import staging, warehouse
from encore.session import fresh_dir, fresh_namespace
from encore.sources import jsonload
from encore.sources.tables import song_catalog, song_files, staged_songs

SONGS_MERGED_COLUMNS = ("song_id string, title string, artist_id string, year int, "
                        "duration decimal(9,5), source string")
_SONG_FIELDS = ("title", "artist_id", "year", "duration")


def catalog_songs(catalog: DataFrame) -> DataFrame:
    """The songs dimension of a catalog with identical repeated records collapsed."""
    return (star.songs(staged_songs(catalog)).distinct()
            .withColumn("source", F.lit("catalog")))


def newest_file_songs(parsed_files: DataFrame) -> DataFrame:
    """One row per song id among loadable files: the file with the greatest path wins.

    A ``max_by`` aggregation, so each song id's competing files are reduced
    map-side rather than sorted in one task.
    """
    good = parsed_files.where(F.col("reason").isNull() & F.col("song_id").isNotNull())
    best = good.groupBy("song_id").agg(
        F.max_by(F.struct(*_SONG_FIELDS), F.col("file")).alias("w"))
    return best.select("song_id", *[F.col(f"w.{c}").alias(c) for c in _SONG_FIELDS],
                       F.lit("file").alias("source"))


def merge_songs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Current rows whose song id has no incoming row, plus every incoming row."""
    kept = current.join(incoming.select("song_id"), "song_id", "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def upsert_songs(spark: SparkSession, table: str, files: DataFrame, namespace: str) -> DataFrame:
    """Merge song files into ``table`` by song id; bad files go to a quarantine table.

    Each file is parsed once. A bad file that the quarantine table already
    holds with the same body is not added again, so a rerun changes nothing.
    """
    path = fresh_dir(spark, "parsed_songs")
    staging.with_bad_bodies(jsonload.parse_song_files(files, keep=("file", "body"))).write.parquet(path)
    parsed = spark.read.parquet(path)
    quarantine = f"{namespace}.quarantine_songs"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine} ({staging.SONG_QUARANTINE_DDL}) USING parquet")
    bad = parsed.where(F.col("reason").isNotNull()).select("file", "body", "reason").distinct().alias("new")
    known = spark.table(quarantine).alias("old")
    same = F.expr("new.file <=> old.file AND new.body <=> old.body")
    bad.join(known, same, "left_anti").write.insertInto(quarantine)
    warehouse.merge_keyed(spark, table, newest_file_songs(parsed), merge_songs, "song_id")
    return spark.table(table).drop(warehouse.KEY_BUCKET)


def upsert_songs_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs table from the catalog, then newly arrived song files merged in by song id."""
    namespace = fresh_namespace(spark, "songs_upsert")
    table = f"{namespace}.songs"
    warehouse.create_keyed_table(spark, table, SONGS_MERGED_COLUMNS)
    warehouse.merge_keyed(spark, table, catalog_songs(song_catalog(spark, data_dir)),
                          merge_songs, "song_id")
    return upsert_songs(spark, table, song_files(spark, data_dir), namespace)
