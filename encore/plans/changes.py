"""Changes to stored tables: new batches, late songs and erased users. A second run of each changes nothing."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.keys import with_surrogate_key
from encore.functions.text import CANCEL_PAGE, has_user
from encore.operators import star
from encore.plans import merges, staging, warehouse
from encore.plans.audits import is_complete
from encore.session import fresh_dir, fresh_namespace, session_conf
from encore.sources import jsonload
from encore.sources.tables import listen_events, log_lines, song_catalog, song_files, songplay_history, staged_songs
from encore.tables import SONGPLAYS, STAGING_EVENTS

QUARANTINED_PLAYS = f"{STAGING_EVENTS.ddl()}, record string"


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once to the shared work folder and read them back."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _add_new(rows: DataFrame, table: str, ddl: str) -> None:
    """Append those distinct ``rows`` that ``table`` (created on first use) does not hold yet."""
    spark = rows.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    same = " AND ".join(f"new.`{c}` <=> old.`{c}`" for c in rows.columns)
    rows.distinct().alias("new").join(spark.table(table).alias("old"), F.expr(same), "left_anti").write.insertInto(table)


def _songs_table(spark: SparkSession, namespace: str, catalog: DataFrame) -> str:
    table = f"{namespace}.songs"
    warehouse.create_keyed_table(spark, table, merges.SONGS_MERGED_COLUMNS)
    warehouse.merge_keyed(spark, table, merges.catalog_songs(catalog), merges.merge_songs, "song_id")
    return table


# ---------------------------------------------------------------- a new batch


def load_batch(spark: SparkSession, lines: DataFrame, files: DataFrame, songs: str, plays: str, namespace: str) -> None:
    """Merge song files into the table ``songs``, then append the plays of the log lines to the table ``plays``.

    Every distinct log record is loaded once: its checksum is stored in the column
    ``record`` of the rows it gives, so rows and memory of them are written together.
    New rows get the keys after the largest stored one. Bad lines, bad files and plays
    that lack a required value are set aside in ``namespace``.
    """
    merges.upsert_songs(spark, songs, files, namespace)
    parsed = _stored(staging.with_bad_bodies(jsonload.parse_event_lines(lines, keep=(*staging.LINE_KEYS, "body"))), "parsed_lines")
    _add_new(parsed.where("reason IS NOT NULL").select(*staging.LINE_KEYS, "body", "reason"),
             f"{namespace}.quarantine_events", staging.QUARANTINE_DDL)
    values = F.to_json(F.struct(*STAGING_EVENTS.names), {"ignoreNullFields": "false"})
    titled = star.titled_plays(parsed.where("reason IS NULL").select(*STAGING_EVENTS.names).distinct()).withColumn("record", F.sha2(values, 256))
    _add_new(titled.where(~is_complete()), f"{namespace}.quarantine_plays", QUARANTINED_PLAYS)
    known = spark.table(plays).where("record IS NOT NULL").select("record").distinct()
    facts = star.songplays_unkeyed(titled.where(is_complete()).join(known, "record", "left_anti"), spark.table(songs), keep=["record"])
    last = spark.table(plays).agg(F.max("songplay_id")).first()[0] or 0
    keyed = with_surrogate_key(facts, "songplay_id", [*star.FACT_ORDER, "record"], start=last + 1)
    keyed.select(*spark.table(plays).columns).write.insertInto(plays)


def load_new_batch(spark: SparkSession, data_dir: str, times: int = 2) -> DataFrame:
    """The stored song plays after a new batch of songs and log lines, which is loaded ``times`` times to the same effect."""
    namespace = fresh_namespace(spark, "new_batch")
    songs, plays = _songs_table(spark, namespace, song_catalog(spark, data_dir)), f"{namespace}.songplays"
    spark.sql(f"CREATE TABLE {plays} ({SONGPLAYS.ddl()}, record string) USING parquet")
    songplay_history(spark, data_dir).select(*SONGPLAYS.names, F.lit(None).cast("string").alias("record")).write.insertInto(plays)
    for _ in range(times):
        load_batch(spark, log_lines(spark, data_dir), song_files(spark, data_dir), songs, plays, namespace)
    return spark.table(plays).select(*SONGPLAYS.names)


# ---------------------------------------------------------------- songs that came late


#: Fact rows with what they were matched on, and ``play``, the first key that the play had.
REPAIRABLE = f"{SONGPLAYS.ddl()}, song string, length decimal(9,5), backfilled boolean, play bigint"


def repair_plays(spark: SparkSession, plays: str, songs: str) -> None:
    """Give stored plays without a song the songs that match them now.

    A play keeps its key and all other values. If several songs match, it takes the
    first by id, and each other song gives a further row with a new key. All rows of
    a play lie in one part of the table, so they are replaced together; parts
    without a repaired play are not touched.
    """
    stored = spark.table(plays)
    unmatched = stored.where("song_id IS NULL").drop("song_id", "artist_id", warehouse.KEY_BUCKET)
    place = F.row_number().over(Window.partitionBy("songplay_id").orderBy("song_id"))
    found = _stored(star.match_songs(unmatched, spark.table(songs)).where("song_id IS NOT NULL")
                    .withColumns({"place": place, "backfilled": F.lit(True)}), "repaired")
    last = stored.agg(F.max("songplay_id")).first()[0] or 0
    further = with_surrogate_key(found.where("place > 1").drop("songplay_id"), "songplay_id", ["play", "place"], start=last + 1)
    columns = [c for c in stored.columns if c != warehouse.KEY_BUCKET]
    warehouse.merge_keyed(
        spark, plays, found.where("place = 1").select(*columns).union(further.select(*columns)),
        lambda current, batch: current.join(batch.select("play").distinct(), "play", "left_anti").select(*columns).union(batch), "play")


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored song plays after a repair of those whose song file arrived after the log."""
    namespace = fresh_namespace(spark, "late_songs")
    plays, catalog = f"{namespace}.songplays", song_catalog(spark, data_dir)
    staged = staging.loaded_lines(log_lines(spark, data_dir)).where(is_complete())
    facts = star.songplays_unkeyed(staged, star.songs(staged_songs(catalog)), keep=["song", "length"])
    keyed = with_surrogate_key(facts, "songplay_id", [*star.FACT_ORDER, "song", "length"])
    warehouse.create_keyed_table(spark, plays, REPAIRABLE)
    rows = keyed.select(*SONGPLAYS.names, "song", "length", F.lit(False).alias("backfilled"), F.col("songplay_id").alias("play"))
    warehouse.merge_keyed(spark, plays, rows, lambda current, batch: batch, "play")
    songs = _songs_table(spark, namespace, catalog)
    merges.upsert_songs(spark, songs, song_files(spark, data_dir), namespace)
    repair_plays(spark, plays, songs)
    return spark.table(plays).select(*SONGPLAYS.names, "backfilled")


# ---------------------------------------------------------------- erased users


PARTS = 64
NOBODY = -1  # the part of rows that have no user id
TASK_SHARE = 16 << 20  # bytes of stored files that a task of an erasure reads at most


def store_by_owner(rows: DataFrame, table: str, owner: Column, unclear: Column) -> None:
    """Store ``rows`` so that an erasure rewrites only the parts that hold an erased user.

    ``owner`` is the user's whole number or NULL. Rows are ``unclear`` if they are personal but name no user.
    """
    owned = rows.withColumns({"owner": owner, "unclear": unclear}).withColumn(
        "part", F.when(F.col("owner").isNull(), NOBODY).otherwise(F.pmod(F.xxhash64("owner"), F.lit(PARTS))).cast("int"))
    owned.write.partitionBy("part").saveAsTable(table)


def marked_rows(stored: DataFrame, users: DataFrame) -> DataFrame:
    """``stored`` rows with ``gone``: whether they are unclear or belong to one of ``users`` (owner).

    The ids are written out first, so that Spark knows how few they are and sends them
    to the rows. Rows without an owner take no part in the join: they would all meet in one task.
    """
    listed = _stored(users.select(F.col("owner").alias("listed")).where("listed IS NOT NULL").distinct(), "listed")
    owned, nobodys = stored.where(F.col("part") != NOBODY), stored.where(F.col("part") == NOBODY)
    found = owned.join(listed, F.expr("owner = listed"), "left").withColumn("gone", F.col("unclear") | F.col("listed").isNotNull())
    return found.drop("listed").union(nobodys.withColumn("gone", F.col("unclear")))


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """While this holds, a task reads ``TASK_SHARE`` of stored files at most, or less if the session says so.

    A task that writes to parts first sorts all its rows by part, and spills those that do not
    fit. A stored file holds one part, so that smaller tasks do not cut the parts into many files.
    """
    usual = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return session_conf(spark, "spark.sql.files.maxPartitionBytes", str(min(usual, TASK_SHARE)))


def erase(spark: SparkSession, table: str, users: DataFrame) -> tuple[int, int, int]:
    """Rewrite ``table`` without the rows of ``users`` (owner) and without unclear rows: (before, erased, left).

    The old files of every part with an erased row are replaced, so no stored file holds one afterwards.
    """
    stored = spark.table(table)
    marked = marked_rows(stored, users)
    parts = {r["part"]: r for r in marked.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("gone").alias("erased")).collect()}
    touched = [p for p, r in parts.items() if r["erased"]]
    emptied = [p for p in touched if parts[p]["erased"] == parts[p]["rows"]]
    if touched:
        with small_tasks(spark), session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            kept = _stored(marked.where(F.col("part").isin(touched) & ~F.col("gone")).select(*stored.columns), "kept")
            kept.write.insertInto(table, overwrite=True)
        columns = ", ".join(f"`{c}`" for c in stored.columns if c != "part")
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            for part in emptied:  # a part without rows left is not replaced by the write above
                spark.sql(f"INSERT OVERWRITE {table} PARTITION (part = {part}) SELECT {columns} FROM {{kept}} WHERE false", kept=kept)
        spark.catalog.refreshTable(table)
    before = sum(r["rows"] for r in parts.values())
    return before, sum(r["erased"] for r in parts.values()), spark.table(table).count()


def owned_lines(lines: DataFrame) -> DataFrame:
    """Log lines with the ``user`` that they name, and whether they are ``personal`` without naming one."""
    parsed = jsonload.parse_event_lines(lines, keep=(*staging.LINE_KEYS, "body"))
    named = F.coalesce("firstName", "lastName").isNotNull() & F.col("userId").isNull()
    blank = lines.where(jsonload.is_blank(F.col("body"))).select(*staging.LINE_KEYS, "body", F.lit(None).cast("int"), F.lit(False))
    return parsed.select(*staging.LINE_KEYS, "body", F.col("userId").alias("user"), (F.col("reason").isNotNull() | named).alias("personal")).union(blank)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase everyone who cancelled from stored copies of the landed log, the song plays and the raw log."""
    namespace = fresh_namespace(spark, "erasure")
    events, number = listen_events(spark, data_dir), lambda c: F.nullif(F.col(c), F.lit("")).try_cast("bigint")
    named = F.coalesce("firstname", "lastname").isNotNull() & ~F.coalesce(has_user(), F.lit(False))
    lines = owned_lines(log_lines(spark, data_dir))
    store_by_owner(events, f"{namespace}.listen_events", number("userid"), named)
    store_by_owner(songplay_history(spark, data_dir), f"{namespace}.songplay_history", number("user_id"), F.lit(False))
    store_by_owner(lines, f"{namespace}.log_lines", F.col("user").cast("bigint"), F.col("personal"))
    users = events.where(F.col("page") == CANCEL_PAGE).select(number("userid").alias("owner")).where("owner IS NOT NULL").distinct()
    return spark.createDataFrame([(name, *erase(spark, f"{namespace}.{name}", users)) for name in ("listen_events", "songplay_history", "log_lines")],
                                 "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
