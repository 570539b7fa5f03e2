"""Structured Streaming over arriving raw log files.

The source is a folder (or glob) of Parquet files of raw lines
(file, line_no, body), the shape in which a landing job drops new log
batches. Every job parses lines with the same rules as the batch loads
(:mod:`encore.sources.jsonload`) and keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off.

Sinks are exactly-once:

* per-batch writes go through ``foreachBatch`` into a folder partitioned by
  ``batch_id`` with dynamic partition overwrite, so a batch that is replayed
  after a failure replaces its own output instead of adding to it;
* plain append streams use the Parquet file sink, whose commit log already
  makes replays idempotent.

Late lines count however late they come. The counts per minute and per day are
stored batch by batch and added up on reading, activity points are appended and
sessions rebuilt from them, so none of these jobs keeps state that could expire.

Each ``*_result`` function reads a sink back as the job's current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.keys import with_surrogate_key
from encore.functions.text import PLAY_PAGE
from encore.functions.timeparts import utc_date
from encore.operators import star
from encore.plans import staging
from encore.plans.users import gap_sessions, session_table
from encore.session import fresh_dir
from encore.sources import jsonload
from encore.sources.tables import song_catalog, songplay_history, staged_songs
from encore.tables import SONGPLAYS, STAGING_EVENTS

LINES_SCHEMA = "file string, line_no int, body string"
DEFAULT_GAP_MS = 1_800_000
FACT_REQUIRED = [c for c in SONGPLAYS.required if c != "songplay_id"]


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines as a stream; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Per-line view: file, line_no, loaded, reason and the 18 staged values."""
    parsed = staging.staged_lines(lines)
    return jsonload.quarantine_view(parsed, STAGING_EVENTS, staging.LINE_KEYS)


def loaded_stream(lines: DataFrame) -> DataFrame:
    return parsed_stream(lines).where("loaded")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition batch_id=<id>, replacing any earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _run(writer, checkpoint: str, until_drained: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_drained:
        query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, batch_id bigint").parquet(path)


# ---------------------------------------------------------------- staging with quarantine

STAGED_LINE_DDL = f"file string, line_no int, {STAGING_EVENTS.ddl()}"
QUARANTINE_LINE_DDL = "file string, line_no int, body string, reason string"


def stage_events_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        until_drained: bool = True) -> StreamingQuery:
    """Append good lines to ``sink/staging_events`` and bad ones to ``sink/quarantine``.

    Each micro-batch is parsed once, cached for its two writes, and written
    under its batch id in both folders.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        view = parsed_stream(batch).join(batch.select("file", "line_no", "body"),
                                         ["file", "line_no"]).persist()
        try:
            write_batch(view.where("loaded").select("file", "line_no", *STAGING_EVENTS.names),
                        f"{sink}/staging_events", batch_id)
            write_batch(view.where(~F.col("loaded")).select("file", "line_no", "body", "reason"),
                        f"{sink}/quarantine", batch_id)
        finally:
            view.unpersist()

    lines = line_stream(spark, source, files_per_batch)
    return _run(lines.writeStream.foreachBatch(handle), checkpoint, until_drained)


def stage_events_result(spark: SparkSession, sink: str) -> DataFrame:
    """Every line seen so far: loaded with its values, or quarantined with its reason."""
    good = _read_batches(spark, f"{sink}/staging_events", STAGED_LINE_DDL).select(
        "file", "line_no", F.lit(True).alias("loaded"), F.lit(None).cast("string").alias("reason"),
        *STAGING_EVENTS.names)
    bad = _read_batches(spark, f"{sink}/quarantine", QUARANTINE_LINE_DDL).select(
        "file", "line_no", F.lit(False).alias("loaded"), "reason",
        *[F.lit(None).cast(t).alias(c) for c, t in STAGING_EVENTS.columns])
    return good.unionByName(bad)


# ---------------------------------------------------------------- redelivery removal


def dedupe_events_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         until_drained: bool = True) -> StreamingQuery:
    """Emit each distinct 18-value record once, however late a copy arrives.

    ``dropDuplicates`` keeps every record key seen in the state store (use
    the RocksDB provider at scale); the file sink makes emission exactly-once.
    """
    records = loaded_stream(line_stream(spark, source, files_per_batch)).select(
        *STAGING_EVENTS.names)
    unique = records.dropDuplicates(STAGING_EVENTS.names)
    writer = unique.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, until_drained)


def dedupe_events_result(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(STAGING_EVENTS.schema).parquet(sink)


# ---------------------------------------------------------------- windowed counts

MINUTE_DDL = "window_start bigint, userId int, plays bigint"
DAY_DDL = "day date, userId int, plays bigint, paid int"


def _counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None,
                   until_drained: bool, count: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Store each micro-batch's own counts under its batch id; readers add them up.

    The stream keeps no state, so a line counts however late it comes, and a
    batch that runs again replaces its own counts.
    """
    lines = loaded_stream(line_stream(spark, source, files_per_batch)).where(F.col("ts").isNotNull())
    return _run(lines.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(count(batch), sink, batch_id)), checkpoint, until_drained)


def plays_per_minute_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            files_per_batch: int | None = None,
                            until_drained: bool = True) -> StreamingQuery:
    """Plays per (minute, user), as each batch of lines brings them."""
    def count(lines: DataFrame) -> DataFrame:
        minute = F.col("ts") - F.pmod(F.col("ts"), F.lit(60_000))
        return (lines.where(F.col("page") == PLAY_PAGE).groupBy(minute.alias("window_start"), "userId")
                .agg(F.count(F.lit(1)).alias("plays")))

    return _counts_stream(spark, source, sink, checkpoint, files_per_batch, until_drained, count)


def plays_per_minute_result(spark: SparkSession, sink: str) -> DataFrame:
    per_user = (_read_batches(spark, sink, MINUTE_DDL).groupBy("window_start", "userId")
                .agg(F.sum("plays").alias("plays")))
    return per_user.groupBy("window_start").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count("userId").cast("bigint").alias("listeners"))


def daily_active_users_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              until_drained: bool = True) -> StreamingQuery:
    """Per (UTC day, user), as each batch brings them: plays and whether any line was on the paid level."""
    def count(lines: DataFrame) -> DataFrame:
        return (lines.groupBy(utc_date("ts").alias("day"), "userId")
                .agg(F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
                     F.max(F.when(F.col("level") == "paid", 1).otherwise(0)).alias("paid")))

    return _counts_stream(spark, source, sink, checkpoint, files_per_batch, until_drained, count)


def daily_active_users_result(spark: SparkSession, sink: str) -> DataFrame:
    per_user = (_read_batches(spark, sink, DAY_DDL).groupBy("day", "userId")
                .agg(F.sum("plays").alias("plays"), F.max("paid").alias("paid")))
    per_day = per_user.groupBy("day").agg(
        F.count("userId").cast("bigint").alias("users"),
        F.count(F.when(F.col("paid") == 1, F.col("userId"))).cast("bigint").alias("paid_users"),
        F.sum("plays").cast("bigint").alias("plays"))
    return per_day.where(F.col("users") > 0)


# ---------------------------------------------------------------- late lines

LATE_DDL = "file_day date, event_day date, days_late int, lines bigint"


def late_lines_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None,
                      until_drained: bool = True) -> StreamingQuery:
    """Running count of late lines per (file day, event day).

    The state is one counter per pair of calendar days, so it stays small
    without a watermark and a line of any lateness is counted. Each
    micro-batch stores the counters it changed; counts only grow, so the
    newest value of a pair is its largest.
    """
    loaded = loaded_stream(line_stream(spark, source, files_per_batch))
    dated = (loaded.where(F.col("ts").isNotNull())
             .select(staging.file_day("file").alias("file_day"), utc_date("ts").alias("event_day"))
             .where(F.col("file_day").isNotNull() & (F.col("file_day") > F.col("event_day"))))
    counts = (dated.groupBy("file_day", "event_day").agg(F.count(F.lit(1)).alias("lines"))
              .select("file_day", "event_day",
                      F.datediff("file_day", "event_day").cast("int").alias("days_late"),
                      F.col("lines").cast("bigint")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id)))
    return _run(writer, checkpoint, until_drained)


def late_lines_result(spark: SparkSession, sink: str) -> DataFrame:
    return (_read_batches(spark, sink, LATE_DDL).groupBy("file_day", "event_day", "days_late")
            .agg(F.max("lines").alias("lines")))


# ---------------------------------------------------------------- sessions


def user_points_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None,
                       until_drained: bool = True) -> StreamingQuery:
    """Every (user, ts) activity point as it arrives, however late.

    The stream keeps no state: points are appended through the file sink and
    the session view removes repeated points, so a line of any lateness
    joins, extends or merges the sessions it belongs to.
    """
    lines = loaded_stream(line_stream(spark, source, files_per_batch))
    points = lines.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select("userId", "ts")
    writer = points.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, until_drained)


def user_sessions_result(spark: SparkSession, sink: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Gap sessions over all points so far: a late point joins, extends or merges sessions."""
    points = spark.read.schema("userId int, ts bigint").parquet(sink).select(
        F.col("userId").alias("uid"), "ts")
    return session_table(gap_sessions(points, gap_ms)).drop("session_start")


# ---------------------------------------------------------------- fact appends

FACT_DDL = SONGPLAYS.ddl()
FACT_QUARANTINE_DDL = ", ".join(f"{c} {t}" for c, t in SONGPLAYS.columns if c != "songplay_id")


KEY_LEDGER_DDL = "last_key bigint"


def _ledger(fact_path: str) -> str:
    return f"{fact_path}_keys"


def seed_fact_table(history: DataFrame, fact_path: str) -> None:
    """Store existing fact rows as batch -1 of the fact folder, and their largest key.

    Done once, before streaming. The key ledger holds one row per batch (the
    last key it used), so later batches find where to continue without
    scanning the fact table.
    """
    write_batch(history.select(*SONGPLAYS.names), fact_path, -1)
    top = history.agg(F.max("songplay_id").cast("bigint").alias("last_key"))
    write_batch(top, _ledger(fact_path), -1)


def songplays_append_stream(spark: SparkSession, source: str, songs: DataFrame, fact_path: str,
                            quarantine_path: str, checkpoint: str,
                            files_per_batch: int | None = None,
                            until_drained: bool = True) -> StreamingQuery:
    """Turn each micro-batch's titled plays into fact rows and append them with new keys.

    Keys continue after the last key of all earlier batches, read from the
    key ledger below this batch id, so a replayed batch gets the same keys.
    Rows with a NULL required column go to the quarantine folder instead.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and cached: the hot-key sample and the fact build both read it.
        staged = loaded_stream(batch).persist()
        facts = star.songplays_unkeyed(staged, songs).persist()
        try:
            complete = F.lit(True)
            for c in FACT_REQUIRED:
                complete = complete & F.col(c).isNotNull()
            write_batch(facts.where(~complete), quarantine_path, batch_id)
            ledger = _read_batches(spark, _ledger(fact_path), KEY_LEDGER_DDL)
            top = ledger.where(F.col("batch_id") < batch_id).agg(F.max("last_key")).first()[0] or 0
            keyed = with_surrogate_key(facts.where(complete), "songplay_id",
                                       star.FACT_ORDER, start=top + 1).persist()
            write_batch(keyed.select(*SONGPLAYS.names), fact_path, batch_id)
            last = keyed.agg(F.coalesce(F.max("songplay_id"), F.lit(top)).cast("bigint")
                             .alias("last_key"))
            write_batch(last, _ledger(fact_path), batch_id)
            keyed.unpersist()
        finally:
            facts.unpersist()
            staged.unpersist()

    lines = line_stream(spark, source, files_per_batch)
    return _run(lines.writeStream.foreachBatch(handle), checkpoint, until_drained)


def songplays_result(spark: SparkSession, fact_path: str) -> DataFrame:
    return _read_batches(spark, fact_path, FACT_DDL).select(*SONGPLAYS.names)


# ---------------------------------------------------------------- runs over a landed folder


def _lines_source(data_dir: str) -> str:
    """The landed raw-line files of a table folder, as a glob the file source lists."""
    return f"{data_dir.rstrip('/')}/log_lines*.parquet"


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into staging and quarantine until drained; every line's outcome."""
    sink, checkpoint = _dirs(spark, "stream_stage")
    stage_events_stream(spark, _lines_source(data_dir), sink, checkpoint)
    return stage_events_result(spark, sink)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and emit each distinct staged record once."""
    sink, checkpoint = _dirs(spark, "stream_dedupe")
    dedupe_events_stream(spark, _lines_source(data_dir), sink, checkpoint)
    return dedupe_events_result(spark, sink)


def stream_plays_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into per-minute plays and listeners."""
    sink, checkpoint = _dirs(spark, "stream_minutes")
    plays_per_minute_stream(spark, _lines_source(data_dir), sink, checkpoint)
    return plays_per_minute_result(spark, sink)


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into exact daily active and paid users and plays."""
    sink, checkpoint = _dirs(spark, "stream_dau")
    daily_active_users_stream(spark, _lines_source(data_dir), sink, checkpoint)
    return daily_active_users_result(spark, sink)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into user activity points and sessionize them by a 30-minute gap."""
    sink, checkpoint = _dirs(spark, "stream_sessions")
    user_points_stream(spark, _lines_source(data_dir), sink, checkpoint)
    return user_sessions_result(spark, sink)


def stream_late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into running counts of lines that landed after their event day."""
    sink, checkpoint = _dirs(spark, "stream_late")
    late_lines_stream(spark, _lines_source(data_dir), sink, checkpoint)
    return late_lines_result(spark, sink)


def stream_songplays_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into song-play facts appended after the stored fact history."""
    base = fresh_dir(spark, "stream_facts")
    fact_path, quarantine_path, checkpoint = f"{base}/songplays", f"{base}/quarantine", f"{base}/ckpt"
    seed_fact_table(songplay_history(spark, data_dir), fact_path)
    songs = star.songs(staged_songs(song_catalog(spark, data_dir)))
    songplays_append_stream(spark, _lines_source(data_dir), songs, fact_path, quarantine_path,
                            checkpoint)
    return songplays_result(spark, fact_path)
