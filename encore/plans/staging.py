"""Staging loads: raw JSON log lines and song files into typed staging tables.

Two shapes of load exist for each input:

* strict (``stage_*_json``): every non-blank line or file must parse, or the
  whole load fails before anything is written;
* quarantine (``stage_*_quarantine``): each bad line or file is set aside
  with its reason and the rest loads.

All parsing happens in one projection over the raw rows (see
:mod:`encore.sources.jsonload`), so a load is a single scan with no shuffle.
Writes go to catalog tables in a namespace in the shared work folder and are
committed by one Spark job each; a strict load first stores its checked rows.

The file-by-file resumable load keeps a ledger of loaded files next to its rows,
so a restart skips every file already recorded and each file lands whole or not
at all. ``load_log_folder`` and ``load_song_folder`` read raw files from storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import PLAY_PAGE
from encore.functions.timeparts import utc_date
from encore.session import fresh_namespace
from encore.sources import jsonload
from encore.sources.files import json_paths, text_lines, whole_texts
from encore.sources.tables import log_lines, song_files
from encore.tables import STAGING_EVENTS, STAGING_SONGS

LINE_KEYS = ("file", "line_no")
QUARANTINE_DDL = "file string, line_no int, body string, reason string"
SONG_QUARANTINE_DDL = "file string, body string, reason string"


# ---------------------------------------------------------------- strict loads


def staged_lines(lines: DataFrame) -> DataFrame:
    """Parsed log lines (file, line_no, reason, 18 staged columns); bad lines keep their reason."""
    return jsonload.parse_event_lines(lines, keep=LINE_KEYS)


def staged_files(files: DataFrame) -> DataFrame:
    """Parsed song files (file, reason, 10 staged columns)."""
    return jsonload.parse_song_files(files, keep=("file",))


def load_events_strict(spark: SparkSession, lines: DataFrame, namespace: str,
                       keep_file: bool = False) -> DataFrame:
    """Validate every line, then append all of them to ``namespace.staging_events``.

    Raises :class:`~encore.sources.jsonload.LoadError` with nothing written if
    any non-blank line cannot be loaded.
    """
    parsed = staged_lines(lines)
    rows = jsonload.all_or_nothing(parsed, STAGING_EVENTS, "staging_events",
                                   keep=["file"] if keep_file else [])
    return _append_new(spark, rows, namespace, "staging_events",
                       ("file string, " if keep_file else "") + STAGING_EVENTS.ddl())


def load_songs_strict(spark: SparkSession, files: DataFrame, namespace: str) -> DataFrame:
    """Validate every song file, then append all of them to ``namespace.staging_songs``."""
    rows = jsonload.all_or_nothing(staged_files(files), STAGING_SONGS, "staging_songs")
    return _append_new(spark, rows, namespace, "staging_songs", STAGING_SONGS.ddl())


def _append_new(spark: SparkSession, rows: DataFrame, namespace: str, table: str,
                ddl: str) -> DataFrame:
    """Append checked rows to ``namespace.table`` (created on first use) in one committed job."""
    name = f"{namespace}.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")
    rows.write.insertInto(name)
    return spark.table(name)


def stage_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the raw log lines into staging_events (18 typed columns)."""
    return load_events_strict(spark, log_lines(spark, data_dir),
                              fresh_namespace(spark, "stage_events"))


def stage_songs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the raw song files into staging_songs (10 typed columns)."""
    return load_songs_strict(spark, song_files(spark, data_dir),
                             fresh_namespace(spark, "stage_songs"))


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix``, at any depth below it.

    A plain prefix test on the path column, which Parquet can push into the
    scan as a ``StringStartsWith`` filter.
    """
    if not prefix.endswith("/"):
        raise ValueError("prefix must be a folder path ending in '/'")
    return lines.where(F.col("file").startswith(prefix))


def load_log_prefix(spark: SparkSession, data_dir: str,
                    prefix: str = "log_data/2024/03/") -> DataFrame:
    """Strict load of the log files under one folder prefix, keeping each row's source file."""
    return load_events_strict(spark, lines_under(log_lines(spark, data_dir), prefix),
                              fresh_namespace(spark, "log_prefix"), keep_file=True)


# ---------------------------------------------------------------- quarantine loads


def with_bad_bodies(parsed: DataFrame) -> DataFrame:
    """Parsed rows that keep their raw ``body`` only where it cannot be loaded."""
    return parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))


def quarantine_events(spark: SparkSession, lines: DataFrame, namespace: str,
                      paths: Sequence[str] = jsonload.EVENT_JSON_PATHS) -> DataFrame:
    """Stage good lines and set bad ones aside, from one parse of the input.

    The parsed lines are written once to a work table (so the two outputs
    come from the same parse and a lost executor recomputes only its part),
    then split into ``staging_events`` and ``quarantine_events``. Returns the
    per-line view: file, line_no, loaded, reason and the 18 staged values.
    """
    parsed = with_bad_bodies(jsonload.parse_event_lines(lines, paths, keep=(*LINE_KEYS, "body")))
    view = jsonload.quarantine_view(parsed, STAGING_EVENTS, (*LINE_KEYS, "body"))
    work = f"{namespace}.`events_parsed`"
    view.write.saveAsTable(work)
    stored = spark.table(work)
    _append_new(spark, stored.where("loaded").select(*STAGING_EVENTS.names), namespace,
                "staging_events", STAGING_EVENTS.ddl())
    bad = stored.where(~F.col("loaded")).select("file", "line_no", "body", "reason")
    _append_new(spark, bad, namespace, "quarantine_events", QUARANTINE_DDL)
    return stored.drop("body")


def quarantine_songs(spark: SparkSession, files: DataFrame, namespace: str) -> DataFrame:
    """Stage good song files and set bad ones aside; returns the per-file view."""
    parsed = with_bad_bodies(jsonload.parse_song_files(files, keep=("file", "body")))
    view = jsonload.quarantine_view(parsed, STAGING_SONGS, ("file", "body"))
    work = f"{namespace}.`songs_parsed`"
    view.write.saveAsTable(work)
    stored = spark.table(work)
    _append_new(spark, stored.where("loaded").select(*STAGING_SONGS.names), namespace,
                "staging_songs", STAGING_SONGS.ddl())
    bad = stored.where(~F.col("loaded")).select("file", "body", "reason")
    _append_new(spark, bad, namespace, "quarantine_songs", SONG_QUARANTINE_DDL)
    return stored.drop("body")


def stage_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines, quarantining each bad line with its reason."""
    return quarantine_events(spark, log_lines(spark, data_dir),
                             fresh_namespace(spark, "events_quarantine"))


def stage_songs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw song files, quarantining each bad file with its reason."""
    return quarantine_songs(spark, song_files(spark, data_dir),
                            fresh_namespace(spark, "songs_quarantine"))


# ---------------------------------------------------------------- reports over staged lines


def loaded_lines(lines: DataFrame) -> DataFrame:
    """Staged values of the loadable lines, with their file and line number."""
    return jsonload.loadable(staged_lines(lines), STAGING_EVENTS, keep=LINE_KEYS)


def distinct_records(staged: DataFrame) -> DataFrame:
    """One row per distinct 18-value record (NULL equals NULL) with its copy count.

    A plain grouping on all columns: partial aggregation folds copies inside
    each task before the shuffle, so redelivered records cost little.
    """
    return (staged.groupBy(*STAGING_EVENTS.names)
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies")))


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged log records with the number of loadable lines carrying each."""
    return distinct_records(loaded_lines(log_lines(spark, data_dir)))


def file_day(path: str = "file"):
    """The first YYYY-MM-DD date in a file path, or NULL when there is none."""
    found = F.regexp_extract(F.col(path), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.to_date(F.nullif(found, F.lit("")), "yyyy-MM-dd")


def late_lines(staged: DataFrame) -> DataFrame:
    """Per (file_day, event_day) with late lines: how many days late and how many lines."""
    dated = (staged.where(F.col("ts").isNotNull())
             .select(file_day("file").alias("file_day"), utc_date("ts").alias("event_day"))
             .where(F.col("file_day").isNotNull() & (F.col("file_day") > F.col("event_day"))))
    return (dated.groupBy("file_day", "event_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .select("file_day", "event_day",
                    F.datediff("file_day", "event_day").cast("int").alias("days_late"), "lines"))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that landed in a file dated after their event day, by both days."""
    return late_lines(loaded_lines(log_lines(spark, data_dir)))


# ---------------------------------------------------------------- resumable file-by-file load


def _ensure_resume_tables(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.lines_by_load (file string, line_no int, body string, reason string, "
              f"{STAGING_EVENTS.ddl()}, load_id string) USING parquet PARTITIONED BY (load_id)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.loaded_files (file string, line_count bigint, load_id string) USING parquet")


def resume_load(spark: SparkSession, lines: DataFrame, namespace: str,
                lines_per_commit: int = 500_000_000, stop_after: int | None = None) -> DataFrame:
    """Load log lines file by file so a stopped run can restart where it left off.

    Files that the ``loaded_files`` ledger does not name are loaded in slices of
    about ``lines_per_commit`` lines. A slice writes its good and bad lines
    together, under a load id of its own, and then its files' ledger entries in
    one commit. Rows count only if the ledger names their load id, so a file's
    staged lines, its bad lines and its entry appear together or not at all,
    whatever an attempt that was stopped has left behind. Every slice reads the
    input's lines again, so slices should be large.

    Files that arrive later are loaded by the next run; lines added to a file
    after it was recorded are not seen. ``stop_after`` stops after that many
    slices, to stand for an interrupted run. Returns the staged rows with their
    source file; :func:`set_aside` gives the bad lines.
    """
    _ensure_resume_tables(spark, namespace)
    ledger = spark.table(f"{namespace}.loaded_files").select(F.col("file").alias("known")).distinct()
    missing = lines.join(ledger, F.expr("file <=> known"), "left_anti")
    slices = -(-missing.count() // lines_per_commit)
    for k in range(slices if stop_after is None else min(slices, stop_after)):
        load_id = uuid.uuid4().hex
        chosen = missing.where(F.pmod(F.xxhash64("file"), F.lit(slices)) == k)
        parsed = with_bad_bodies(jsonload.parse_event_lines(chosen, keep=(*LINE_KEYS, "body")))
        (parsed.select(*LINE_KEYS, "body", "reason", *STAGING_EVENTS.names, F.lit(load_id).alias("load_id"))
         .write.insertInto(f"{namespace}.lines_by_load"))
        (chosen.groupBy("file").agg(F.count(F.lit(1)).alias("line_count")).withColumn("load_id", F.lit(load_id))
         .coalesce(1).write.insertInto(f"{namespace}.loaded_files"))
    return _committed(spark, namespace).where("reason IS NULL").select("file", *STAGING_EVENTS.names)


def _committed(spark: SparkSession, namespace: str) -> DataFrame:
    done = spark.table(f"{namespace}.loaded_files").select("load_id").distinct()
    return spark.table(f"{namespace}.lines_by_load").join(done, "load_id", "left_semi")


def set_aside(spark: SparkSession, namespace: str) -> DataFrame:
    """The bad lines of a resumable load, with their reason."""
    return _committed(spark, namespace).where("reason IS NOT NULL").select(*LINE_KEYS, "body", "reason")


def resume_stage_events(spark: SparkSession, data_dir: str, lines_per_commit: int = 2_000, stops: Sequence[int] = (1,)) -> DataFrame:
    """Run the resumable load, stopping after each count of slices in ``stops``, then finish it."""
    namespace = fresh_namespace(spark, "resume_events")
    lines = log_lines(spark, data_dir)
    for stop in stops:
        resume_load(spark, lines, namespace, lines_per_commit, stop_after=stop)
    return resume_load(spark, lines, namespace)


# ---------------------------------------------------------------- loads from storage


def load_log_folder(spark: SparkSession, folder: str, paths_file: str, namespace: str) -> DataFrame:
    """Load all log files below ``folder`` by the paths in ``paths_file``, setting bad lines aside.

    Good lines go to ``namespace.staging_events``, bad ones to ``quarantine_events``.
    A wrong number of paths fails before a log file is read. Returns the loaded
    rows with the file they came from.
    """
    paths = json_paths(spark, paths_file)
    if len(paths) != len(STAGING_EVENTS.columns):
        raise jsonload.LoadError(f"{len(paths)} JSON paths for {len(STAGING_EVENTS.columns)} columns of staging_events")
    lines = text_lines(spark, folder).select("file", F.lit(None).cast("int").alias("line_no"), "body")
    view = quarantine_events(spark, lines, namespace, paths)
    return view.where("loaded").select("file", *STAGING_EVENTS.names)


def load_song_folder(spark: SparkSession, folder: str, namespace: str) -> DataFrame:
    """Load all song files below ``folder``, one JSON object each, setting bad files aside.

    Good files go to ``namespace.staging_songs``, bad ones to ``quarantine_songs``.
    """
    view = quarantine_songs(spark, whole_texts(spark, folder), namespace)
    return view.where("loaded").select("file", *STAGING_SONGS.names)


# ---------------------------------------------------------------- batches that pass every check


def complete_lines(lines: DataFrame) -> DataFrame:
    """The lines that enter every table: loadable, and if they are plays, without a missing required value."""
    parsed = jsonload.parse_event_lines(lines, keep=(*LINE_KEYS, "body")).where("reason IS NULL")
    needed = [F.col(c).isNotNull() for c in ("ts", "userId", "firstName", "lastName", "gender", "level", "sessionId", "location", "userAgent")]
    plays = F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False))
    return parsed.where(~plays | reduce(and_, needed)).select(*LINE_KEYS, "body")


def complete_files(files: DataFrame) -> DataFrame:
    """The song files that enter every table: loadable and without a missing required value."""
    parsed = jsonload.parse_song_files(files, keep=("file", "body")).where("reason IS NULL")
    return parsed.dropna(subset=["song_id", "title", "artist_id", "artist_name", "year", "duration"]).select("file", "body")
