"""How many things run at once: sweeps over the ends of time intervals.

Every interval adds 1 where it starts and takes 1 away where it ends. The running
sum of these steps is how many are open. Steps are first added up per moment, then
summed within short slices of time; what earlier slices leave open is carried over
from a small table with one row per slice. So a busy day or user spreads over many
tasks, and no task sees more than one slice of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import PLAY_PAGE, has_user, user_id_int
from encore.sources.tables import listen_events

SLICE_MS = 60_000
DAY_MS = 86_400_000
LONGEST = 9999.99999  # seconds that a stored length can hold


def play_spans(events: DataFrame) -> DataFrame:
    """Song plays with a usable length, as ``begins`` (included) to ``ends`` (excluded) in epoch milliseconds."""
    length = F.col("length").try_cast("decimal(9,5)")
    return (events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & (F.col("length") > 0) & (F.col("length") <= LONGEST))
            .withColumns({"begins": F.col("ts"), "ends": F.col("ts") + F.floor(length * 1000).cast("bigint")}).where("ends > begins"))


def interval_steps(spans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, at, step): +1 where an interval begins, -1 where it ends."""
    ends = F.explode(F.array(F.struct(F.col("begins").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step"))))
    return spans.select(*keys, ends.alias("s")).select(*keys, "s.*")


def open_counts(steps: DataFrame, keys: Sequence[str] = (), slice_ms: int = SLICE_MS) -> DataFrame:
    """(keys, at, step, open): the steps of each moment added up, and how many intervals are open from then on."""
    moments = (steps.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
               .withColumn("slice", F.floor(F.col("at") / slice_ms)))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(*keys, "slice").agg(F.sum("step").alias("total"))
               .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("slice").alias("_slice"),
                       F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried")))
    same = " AND ".join(f"{k} <=> _{k}" for k in (*keys, "slice"))
    running = F.sum("step").over(Window.partitionBy(*keys, "slice").orderBy("at"))
    return (moments.withColumn("running", running).join(carried, F.expr(same))
            .select(*keys, "at", "step", (F.col("running") + F.col("carried")).alias("open")))


def daily_peaks(spans: DataFrame) -> DataFrame:
    """(day, peak_plays, peak_at): the most intervals open at one moment of each UTC day, and when that was first so."""
    # An interval that runs past midnight also marks it, because a peak can be reached there.
    nights = (spans.select(F.explode(F.sequence(F.floor(F.col("begins") / DAY_MS) + 1, F.floor((F.col("ends") - 1) / DAY_MS) + 1)).alias("day"),
                           "ends").select((F.col("day") * DAY_MS).alias("at"), "ends").where("at < ends").select("at").distinct())
    counts = open_counts(interval_steps(spans).union(nights.select("at", F.lit(0))))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / DAY_MS).cast("int"))
    return (counts.where("open > 0").groupBy(day.alias("day"))
            .agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
            .select("day", F.col("peak.open").alias("peak_plays"), (-F.col("peak.before")).alias("peak_at")))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's peak number of songs playing at once, to size the streaming service; redelivered records count once."""
    return daily_peaks(play_spans(listen_events(spark, data_dir).distinct()))


def shared_moments(spans: DataFrame) -> DataFrame:
    """Users whose intervals (user_id, session_id, begins, ends) are open in two or more sessions at once.

    Returns (user_id, peak_sessions, shared_ms, first_shared). Overlaps within one session do not count.
    """
    within = open_counts(interval_steps(spans, ["user_id", "session_id"]), ["user_id", "session_id"])
    change = lambda least: ((F.col("open") >= least).cast("int") - (F.col("open") - F.col("step") >= least).cast("int"))
    sessions = within.select("user_id", "at", change(1).alias("step")).where("step <> 0")
    shared = open_counts(sessions, ["user_id"]).withColumn("change", change(2))
    # The time between a rise and the next fall is the sum of all falls less the sum of all rises.
    return (shared.groupBy("user_id").agg(
        F.max("open").alias("peak_sessions"), F.sum(-F.col("change") * F.col("at")).alias("shared_ms"),
        F.min(F.when(F.col("change") > 0, F.col("at"))).alias("first_shared")).where("peak_sessions > 1"))


def account_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that play music in several sessions at the same moment, a sign that people share them."""
    plays = play_spans(listen_events(spark, data_dir).where(has_user() & F.col("sessionid").isNotNull()))
    return shared_moments(plays.select(user_id_int().alias("user_id"), F.col("sessionid").alias("session_id"), "begins", "ends"))
