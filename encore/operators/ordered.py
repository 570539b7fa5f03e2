"""Ordered scans per key that stay parallel when one key is huge.

A window partitioned by user sends all of a user's rows to one task; a shared
account with a third of the log would then be a single task. These helpers
split each key's rows into buckets (for example the UTC day of the event), run
the window inside (key, bucket), and repair the bucket edges with a small
per-(key, bucket) table (one row per key and bucket, so its per-key windows
scale with the number of buckets, not of rows).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _order_key(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _join_back(df: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the columns of ``per_key`` for the same keys; NULL keys match each other."""
    other = per_key.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return df.join(other, same, "left").drop(*[f"_of_{k}" for k in keys])


def lag_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               values: Sequence[str], bucket: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>``: each value of the previous row of the same key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a day
    number derived from the time column, say).
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*_order(order))
    with_local = df
    for v in values:
        with_local = with_local.withColumn(f"_local_{v}", F.lag(v).over(inner))
    with_local = with_local.withColumn("_first_in_bucket", F.row_number().over(inner) == 1)

    last = (df.groupBy(*keys, bucket)
            .agg(F.max(F.struct(_order_key(order).alias("o"),
                                *[F.col(v).alias(v) for v in values])).alias("_last")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    carried = last.select(*keys, bucket, F.lag("_last").over(across).alias("_carry"))
    joined = _join_back(with_local, carried, [*keys, bucket])
    out = joined
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_first_in_bucket"), F.col(f"_carry.{v}")).otherwise(F.col(f"_local_{v}")))
    return out.drop("_first_in_bucket", "_carry", *[f"_local_{v}" for v in values])


def ffill_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 value: str, bucket: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of its key."""
    inner = (Window.partitionBy(*keys, bucket).orderBy(*_order(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local_fill", F.last(value, ignorenulls=True).over(inner))
    last = (df.where(F.col(value).isNotNull()).groupBy(*keys, bucket)
            .agg(F.max(F.struct(_order_key(order).alias("o"), F.col(value).alias("v")))
                 .getField("v").alias("_bucket_last")))
    buckets = _join_back(df.select(*keys, bucket).distinct(), last, [*keys, bucket])
    before = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = buckets.select(*keys, bucket,
                             F.last("_bucket_last", ignorenulls=True).over(before).alias("_carry"))
    return (_join_back(local, carried, [*keys, bucket])
            .withColumn(out, F.coalesce("_local_fill", "_carry"))
            .drop("_local_fill", "_carry"))


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    bucket: str, out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row among its key's rows in ``order``."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*_order(order))
    local = df.withColumn("_local_pos", F.row_number().over(inner))
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, bucket,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (_join_back(local, offsets, [*keys, bucket])
            .withColumn(out, (F.col("_offset") + F.col("_local_pos")).cast("bigint"))
            .drop("_local_pos", "_offset"))
