"""The load pipeline: raw JSON to staging, staging to the star schema.

``load_staging`` appends the song files, then the log lines, to the staging
tables, each load validated in full before its single commit. ``load_star``
appends users, songs, artists, time and then songplays, checking NOT NULL and
byte widths before every write; songplays joins the *stored* songs table, so
songs are written first. ``run`` chains both.

Two modes:

* ``append`` writes straight into the live tables; nothing is truncated, so a
  second run doubles staging and multiplies the star tables.
* ``replace`` (the default) builds every table into a fresh candidate
  namespace and only when all loads and checks pass points the live
  namespace's tables at the new files. A failure anywhere leaves the live
  warehouse exactly as it was.

Each step reports (table_name, rows, status) with status 'ok', 'failed' or
'skipped'; a failed step stops the run, as an uncaught load error would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import star
from encore.operators.quality import ConstraintViolation
from encore.plans import staging, warehouse
from encore.plans import star as star_sql
from encore.session import fresh_dir, fresh_namespace
from encore.sources import jsonload
from encore.sources.tables import (listen_events, log_lines, song_catalog, song_files,
                                   staged_event_tables, staged_events, staged_songs)
from encore.tables import (ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME,
                           USERS, TableSpec)

STAGING_ORDER = (STAGING_SONGS, STAGING_EVENTS)
STAR_ORDER = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
TABLE_ORDER = STAGING_ORDER + STAR_ORDER
LOAD_ERRORS = (jsonload.LoadError, ConstraintViolation)

_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_appended", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _report(spark: SparkSession, steps: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(steps, _REPORT)


def _run_steps(steps: list[tuple[str, Callable[[], int]]]) -> list[tuple[str, int, str]]:
    """Run steps in order; the first failure stops the run and later steps are skipped."""
    out, failed = [], False
    for name, step in steps:
        if failed:
            out.append((name, 0, "skipped"))
            continue
        try:
            out.append((name, step(), "ok"))
        except LOAD_ERRORS:
            out.append((name, 0, "failed"))
            failed = True
    return out


def _counted_append(df: DataFrame, namespace: str, spec: TableSpec,
                    buckets: int | None = None, placed: bool = False) -> int:
    """Check, append with the declared layout, and return how many rows were appended.

    The count is the stored table's row count after the commit minus before
    it (Parquet footers answer both), so it is what the table really gained.
    """
    warehouse.create_table(df.sparkSession, namespace, spec, buckets)
    before = warehouse.read(df.sparkSession, namespace, spec.name).count()
    jsonload.strict_write(lambda: warehouse.append(df, namespace, spec, placed=placed))
    return warehouse.read(df.sparkSession, namespace, spec.name).count() - before


# ---------------------------------------------------------------- staging


def load_staging(spark: SparkSession, files: DataFrame, lines: DataFrame, namespace: str,
                 on_bad_input: str = "fail") -> list[tuple[str, int, str]]:
    """Song files, then log lines, into the staging tables; each load commits alone.

    ``on_bad_input='fail'`` makes each load all-or-nothing; ``'quarantine'``
    sets bad files and lines aside in quarantine tables and loads the rest.
    """
    if on_bad_input not in ("fail", "quarantine"):
        raise ValueError(f"unknown on_bad_input {on_bad_input!r}")

    def songs() -> int:
        parsed = staging.staged_files(files)
        if on_bad_input == "fail":
            rows = jsonload.all_or_nothing(parsed, STAGING_SONGS, "staging_songs")
        else:
            _quarantine(parsed.where(F.col("reason").isNotNull()).select("file", "reason"),
                        namespace, "quarantine_songs")
            rows = jsonload.loadable(parsed, STAGING_SONGS)
        return _counted_append(rows, namespace, STAGING_SONGS)

    def events() -> int:
        parsed = staging.staged_lines(lines)
        if on_bad_input == "fail":
            rows = jsonload.all_or_nothing(parsed, STAGING_EVENTS, "staging_events")
        else:
            _quarantine(parsed.where(F.col("reason").isNotNull())
                        .select("file", "line_no", "reason"), namespace, "quarantine_events")
            rows = jsonload.loadable(parsed, STAGING_EVENTS)
        return _counted_append(rows, namespace, STAGING_EVENTS)

    return _run_steps([("staging_songs", songs), ("staging_events", events)])


def _quarantine(bad: DataFrame, namespace: str, table: str) -> None:
    bad.write.mode("append").saveAsTable(f"{namespace}.{table}")


def etl_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw song files then raw log lines into staging; report rows appended per table."""
    namespace = fresh_namespace(spark, "etl_staging")
    for spec in STAGING_ORDER:
        warehouse.create_table(spark, namespace, spec)
    return _report(spark, load_staging(spark, song_files(spark, data_dir),
                                       log_lines(spark, data_dir), namespace))


# ---------------------------------------------------------------- star


def load_star(spark: SparkSession, events: DataFrame, catalog: DataFrame, namespace: str,
              ts_precision: str = "exact",
              buckets: int | None = None) -> list[tuple[str, int, str]]:
    """Append users, songs, artists, time and songplays, checked before each write.

    Songplays are matched against the songs table as stored (so songs must
    come first), and new fact keys continue after the largest stored key.
    """
    def fact() -> int:
        stored_songs = warehouse.read(spark, namespace, SONGS.name)
        warehouse.create_table(spark, namespace, SONGPLAYS, buckets)
        first = warehouse.max_key(namespace, SONGPLAYS, spark) + 1
        rows = star.songplays(events, stored_songs, first_key=first)
        if ts_precision == "float32":
            rows = rows.withColumn("start_time", F.col("start_time").cast("float").cast("bigint"))
        return _counted_append(rows, namespace, SONGPLAYS, buckets)

    steps = [
        ("users", lambda: _counted_append(star.users(events), namespace, USERS, buckets)),
        ("songs", lambda: _counted_append(star.songs(catalog), namespace, SONGS, buckets)),
        ("artists", lambda: _counted_append(star.artists(catalog), namespace, ARTISTS, buckets)),
        ("time", lambda: _counted_append(star.time(warehouse.in_order(events, "ts"), ts_precision), namespace, TIME, buckets, placed=True)),
        ("songplays", fact),
    ]
    return _run_steps(steps)


def etl_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the five star tables from the landed log and catalog; report rows appended."""
    namespace = fresh_namespace(spark, "etl_star")
    events = staged_events(listen_events(spark, data_dir))
    catalog = staged_songs(song_catalog(spark, data_dir))
    return _report(spark, load_star(spark, events, catalog, namespace))


# ---------------------------------------------------------------- whole run


def run(spark: SparkSession, files: DataFrame, lines: DataFrame, namespace: str,
        mode: str = "replace", ts_precision: str = "exact", on_bad_input: str = "fail",
        buckets: int | None = None) -> list[tuple[str, int, str]]:
    """Staging then star over the freshly staged tables; see the module notes on modes."""
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    target = namespace if mode == "append" else fresh_namespace(spark, "candidate")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    for spec in TABLE_ORDER:
        warehouse.create_table(spark, target, spec, buckets)
    steps = load_staging(spark, files, lines, target, on_bad_input)
    if any(status != "ok" for _, _, status in steps):
        steps += [(spec.name, 0, "skipped") for spec in STAR_ORDER]
    else:
        events = warehouse.read(spark, target, STAGING_EVENTS.name)
        catalog = warehouse.read(spark, target, STAGING_SONGS.name)
        steps += load_star(spark, events, catalog, target, ts_precision, buckets)
    if mode == "replace" and all(status == "ok" for _, _, status in steps):
        warehouse.publish(spark, target, namespace, TABLE_ORDER)
    return steps


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the staging and user tables of a new warehouse, reset it, and count each table's rows before and after."""
    namespace = fresh_namespace(spark, "reset_warehouse")
    warehouse.reset(spark, namespace)
    events, catalog = staged_events(listen_events(spark, data_dir)), staged_songs(song_catalog(spark, data_dir))
    for spec, rows in ((STAGING_EVENTS, events), (STAGING_SONGS, catalog), (USERS, star.users(events))):
        warehouse.append(rows, namespace, spec, check=False)
    before = table_counts(spark, namespace)
    warehouse.reset(spark, namespace)
    after = table_counts(spark, namespace)
    return spark.createDataFrame([(s.name, before[s.name], after[s.name]) for s in TABLE_ORDER],
                                 "table_name string, rows_before bigint, row_count bigint")


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a warehouse, set it up again, and list the tables found then, with their rows before and after.

    A table that the warehouse does not declare is added before, to show that it goes too.
    """
    namespace = fresh_namespace(spark, "setup")
    warehouse.set_up(spark, namespace)
    events, catalog = staged_event_tables(spark, data_dir)
    for spec, rows in ((STAGING_EVENTS, events), (STAGING_SONGS, catalog)):
        warehouse.append(rows, namespace, spec, check=False)
    load_star(spark, events, catalog, namespace)
    spark.range(1).write.saveAsTable(f"{namespace}.undeclared")
    before = table_counts(spark, namespace)
    warehouse.set_up(spark, namespace)
    found = sorted(table.name for table in spark.catalog.listTables(namespace) if not table.isTemporary)
    after = warehouse.row_counts(spark, namespace, found)
    return spark.createDataFrame(
        [(name, before.get(name, 0), after[name], ",".join(warehouse.read(spark, namespace, name).columns).lower()) for name in found],
        "table_name string, rows_before bigint, rows_after bigint, column_names string")


def table_counts(spark: SparkSession, namespace: str) -> dict[str, int]:
    return warehouse.row_counts(spark, namespace, [s.name for s in TABLE_ORDER])


def etl_end_to_end(spark: SparkSession, data_dir: str, namespace: str | None = None,
                   mode: str = "replace") -> DataFrame:
    """Load raw song and log files to staging, then build the star; row counts per table after."""
    live = namespace or fresh_namespace(spark, "warehouse")
    steps = run(spark, song_files(spark, data_dir), log_lines(spark, data_dir), live, mode)
    counts = table_counts(spark, live)
    rows = [(name, counts[name], status) for name, _, status in steps]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


def etl_rerun_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load twice in append mode into an empty warehouse; row counts after.

    The files and lines that pass every check are stored first and loaded twice.
    Nothing is truncated between runs, so staging, users and artists end at twice
    one run, songs and time at three times, unmatched facts at three times and
    matched facts at seven times.
    """
    live = fresh_namespace(spark, "rerun")
    stored = []
    for rows in (staging.complete_files(song_files(spark, data_dir)), staging.complete_lines(log_lines(spark, data_dir))):
        path = fresh_dir(spark, "complete")
        rows.write.parquet(path)
        stored.append(spark.read.schema(rows.schema).parquet(path))
    for _ in range(2):
        for name, _, status in run(spark, *stored, live, mode="append"):
            if status != "ok":
                raise jsonload.LoadError(f"{name} could not be loaded")
    counts = table_counts(spark, live)
    return spark.createDataFrame([(s.name, counts[s.name]) for s in TABLE_ORDER],
                                 "table_name string, row_count bigint")


# ---------------------------------------------------------------- stored layout

# Row counts the stored tables must hold (the builders' counts), each sorted.
STAR_LAYOUT_SQL = f"""
SELECT 'songplays' AS table_name, count(*) AS row_count, true AS sorted
FROM ({star_sql.SONGPLAYS_UNKEYED_SQL})
UNION ALL SELECT 'songs', count(*), true FROM ({star_sql.SONGS_SQL})
UNION ALL SELECT 'users', count(*), true FROM ({star_sql.USERS_SQL})
UNION ALL SELECT 'artists', count(*), true FROM ({star_sql.ARTISTS_SQL})
UNION ALL SELECT 'time', count(*), true FROM ({star_sql.TIME_SQL})
"""


def _split_summaries(stored: DataFrame, key: str) -> DataFrame:
    """Per file split: (file, block start, first key, last key, in order), one pass, no shuffle.

    Each task reads its splits in stored order and flags any descent inside a
    split. NULL sort keys count as the smallest values. The function refers
    only to pandas and builtins, so Python workers need not import this package.
    """
    import pandas as pd

    def summarize(batches):
        seen: dict = {}
        for pdf in batches:
            for name, start, value in zip(pdf["_file"], pdf["_start"], pdf["_k"]):
                split = (name, int(start))
                if split not in seen:
                    seen[split] = [value, value, True]
                    continue
                entry = seen[split]
                prev = entry[1]
                if prev is not None and (value is None or value < prev):
                    entry[2] = False
                entry[1] = value
        if seen:
            yield pd.DataFrame({
                "file": [f for f, _ in seen], "start": [b for _, b in seen],
                "first": [v[0] for v in seen.values()], "last": [v[1] for v in seen.values()],
                "ordered": [v[2] for v in seen.values()]})

    key_type = stored.schema[key].dataType.simpleString()
    keyed = stored.select(F.input_file_name().alias("_file"),
                          F.input_file_block_start().alias("_start"), F.col(key).alias("_k"))
    return keyed.mapInPandas(
        summarize, f"file string, start long, first {key_type}, last {key_type}, ordered boolean")


def stored_sorted(spark: SparkSession, table: str, key: str) -> bool:
    """True when every file of ``table`` holds its rows in ``key`` order.

    Splits are checked inside their task; the seams between consecutive
    splits of one file are checked on the small per-split table (one row per
    split), so files of any size and any split setting are handled.
    """
    splits = _split_summaries(spark.table(table), key)
    w = Window.partitionBy("file").orderBy("start")
    prev_last = F.lag("last").over(w)
    # No previous split, or one ending in NULL (the smallest value), never breaks the order.
    seam_ok = prev_last.isNull() | (F.col("first").isNotNull() & (F.col("first") >= prev_last))
    row = splits.select((F.col("ordered") & seam_ok).cast("int").alias("ok")).agg(F.min("ok")).first()
    return row[0] is None or bool(row[0])


def write_star_layout(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Store fact and dimensions with their declared layout and verify it from the files."""
    namespace = fresh_namespace(spark, "layout")
    events = staged_events(listen_events(spark, data_dir))
    catalog = staged_songs(song_catalog(spark, data_dir))
    builders = {"songplays": star.songplays(events, star.songs(catalog)),
                "songs": star.songs(catalog), "users": star.users(events),
                "artists": star.artists(catalog), "time": star.time(warehouse.in_order(events, "ts"))}
    rows = []
    for spec in (SONGPLAYS, SONGS, USERS, ARTISTS, TIME):
        warehouse.create_table(spark, namespace, spec, buckets)
        warehouse.append(builders[spec.name], namespace, spec, check=False, placed=spec is TIME)
        name = warehouse.qualified(namespace, spec.name)
        count = spark.table(name).count()
        rows.append((spec.name, count, stored_sorted(spark, name, spec.sort_by)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, sorted boolean")
