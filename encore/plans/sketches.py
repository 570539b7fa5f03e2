"""Approximate answers over the whole log with bounded memory.

* distinct listeners per title: one DataSketches HLL sketch per title, which
  takes a few bytes per listener until a title has many of them;
* daily active users: DataSketches HLL sketches per day, kept as binary
  values so days and batches merge with ``hll_union_agg``;
* session quantiles: ``percentile_approx`` (a Greenwald-Khanna summary);
* heavy hitters: Misra-Gries summaries of k counters per partition, merged
  by key. Each count is underestimated by at most N / (k + 1), so with
  k = 1000 every estimate is within 0.1% of N.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import PLAY_PAGE, has_user, user_id_int
from encore.functions.timeparts import utc_date
from encore.plans.reports import sessions
from encore.session import work_root
from encore.sources.tables import listen_events

TITLE_SKETCH_LG_K = 14   # as below; titles with few listeners keep short lists instead of buckets
DAY_SKETCH_LG_K = 14     # 2^14 buckets: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.005
HEAVY_COUNTERS = 1000


def _titled(events: DataFrame) -> DataFrame:
    return events.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull())


# ---------------------------------------------------------------- distinct counts


def listeners_per_song(events: DataFrame, lg_k: int = TITLE_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners of every logged title (titled plays with a user)."""
    plays = _titled(events).where(has_user("userid"))
    sketch = F.hll_sketch_agg(user_id_int("userid"), lg_k)
    return plays.groupBy("song").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("listeners_est"))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners of every logged title, from HLL sketches."""
    return listeners_per_song(listen_events(spark, data_dir))


def daily_user_sketches(events: DataFrame, lg_k: int = DAY_SKETCH_LG_K) -> DataFrame:
    """(day, sketch): a mergeable HLL sketch of the user ids active on each UTC day."""
    rows = events.where(has_user("userid"))
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.hll_sketch_agg(user_id_int("userid"), lg_k).alias("sketch"))


def estimate_days(sketches: DataFrame) -> DataFrame:
    """Per-day estimates plus a total row (day NULL) from the union of all day sketches."""
    per_day = sketches.select("day", F.hll_sketch_estimate("sketch").alias("users_est"))
    total = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("date").alias("day"), F.hll_sketch_estimate("sketch").alias("users_est"))
    return per_day.unionByName(total).select("day", F.col("users_est").cast("bigint"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day and over the whole log, from mergeable HLL sketches."""
    return estimate_days(daily_user_sketches(listen_events(spark, data_dir)))


# ---------------------------------------------------------------- quantiles

QUANTILES = (0.5, 0.9, 0.99)


def session_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of plays per session and of session span in milliseconds."""
    per_session = sessions(events).select(
        F.col("plays").cast("double").alias("plays"),
        (F.col("last_ts") - F.col("first_ts")).cast("double").alias("span_ms"))
    q = F.array(*[F.lit(x) for x in QUANTILES])
    summary = per_session.agg(
        F.percentile_approx("plays", q, accuracy).alias("plays"),
        F.percentile_approx("span_ms", q, accuracy).alias("span_ms"))
    rows = [F.struct(F.lit(m).alias("measure"), F.lit(x).alias("q"),
                     F.col(m)[i].cast("double").alias("value"))
            for m in ("plays", "span_ms") for i, x in enumerate(QUANTILES)]
    return summary.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per session and session span."""
    return session_quantiles(listen_events(spark, data_dir))


# ---------------------------------------------------------------- heavy hitters


def _partition_summary(k: int):
    """A per-partition Misra-Gries pass with k counters.

    The function is self-contained (it refers only to pandas and builtins),
    so Python workers can run it without importing this package.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for key, c in pdf["song"].value_counts(dropna=True).items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > k:
                # Subtract the (k+1)-th largest count; keep what stays positive.
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {key: c - cut for key, c in counts.items() if c > cut}
        # The partition's row count travels as a row with a NULL key.
        yield pd.DataFrame({"song": [None, *counts.keys()], "n": [total, *counts.values()]})
    return summarize


def heavy_hitters(titles: DataFrame, share: float = HEAVY_SHARE,
                  k: int = HEAVY_COUNTERS) -> DataFrame:
    """Values of ``song`` with an estimated count of at least ``share`` of all rows.

    Each partition streams its rows once, keeping at most k counters (plus
    one batch), and emits its summary; summaries are merged by key with a
    distributed sum, and one final reduction to k counters uses the
    (k+1)-th largest merged count, found by a top-(k+1) over the merged
    summary. Estimates never exceed the true count and are short by at most
    N / (k + 1).
    """
    summaries = titles.select("song").mapInPandas(_partition_summary(k), "song string, n long")
    # At most k rows per partition: small, so it is checkpointed once and read three times.
    work_root(titles.sparkSession)
    merged = summaries.groupBy("song").agg(F.sum("n").alias("n")).checkpoint()
    total = merged.where(F.col("song").isNull()).agg(F.sum("n")).first()[0] or 0
    counters = merged.where(F.col("song").isNotNull())
    top = [r["n"] for r in counters.orderBy(F.col("n").desc()).limit(k + 1).collect()]
    cut = top[k] if len(top) > k else 0
    # Only two numbers reach the driver (the row count and the cut); the counters stay distributed.
    estimates = counters.select("song", (F.col("n") - F.lit(cut)).cast("bigint").alias("plays_est"))
    return estimates.where(F.col("plays_est") >= F.lit(total * share))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with at least 0.5% of all plays and their estimated counts, in bounded memory."""
    return heavy_hitters(_titled(listen_events(spark, data_dir)))
