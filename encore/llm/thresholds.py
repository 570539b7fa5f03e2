"""Budgets as hash thresholds: pick rows up to a total size without sorting them.

Every row has a key spread over ``[0, 2**KEY_BITS)``. The rows below a threshold
are taken, so what matters is where the sum of their sizes meets the budget.
Sizes are summed by bucket of the key; only the bucket in which the budget runs
out is cut into finer buckets, until it holds a single key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import saved

KEY_BITS = 60
_STEP = 15  # bits of the key that one histogram resolves


def hash_key(*columns):
    """A key for :func:`thresholds` that spreads rows evenly and is the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(group, threshold): take the rows of ``group`` with ``key < threshold`` to come nearest to its budget.

    ``rows`` has group, key and size, ``budgets`` has group and budget; groups are
    matched with NULL equal to NULL. Rows with equal keys are taken together. The
    sum misses the budget by at most half the size of the rows at the boundary.
    A budget beyond the group's total takes all its rows.
    """
    open_ = budgets.select("group", "budget", F.lit(0).cast("long").alias("bucket"), F.lit(0.0).alias("before"))
    done = None
    for shift in range(KEY_BITS - _STEP, -1, -_STEP):
        inside = rows.withColumn("bucket", F.shiftright("key", shift + _STEP))
        if done is not None:  # the first histogram covers all rows, so it needs no join
            inside = inside.alias("r").join(open_.select("group", "bucket").alias("o"), F.expr(
                "r.group <=> o.group AND r.bucket = o.bucket"), "left_semi")
        sums = (inside.groupBy("group", F.shiftright("key", shift).alias("bucket"))
                .agg(F.sum("size").cast("double").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")))
        running = Window.partitionBy("group").orderBy("bucket")
        reached = (sums.withColumn("upto", F.sum("size").over(running)).alias("s")
                   .join(open_.select("group", "budget", "before").alias("o"), F.expr("s.group <=> o.group"))
                   .withColumn("upto", F.col("upto") + F.col("before")).where("upto > budget")
                   .groupBy("s.group").agg(F.min_by(F.struct("budget", "bucket", "low", "high", "size", "upto"), "bucket").alias("at"))
                   .select("group", "at.*").withColumn("before", F.col("upto") - F.col("size")))
        reached = saved(reached, "boundary")
        settled = reached.where("low = high").select("group", F.when(
            F.col("budget") - F.col("before") >= F.col("size") / 2, F.col("high") + 1).otherwise(F.col("low")).alias("threshold"))
        done = settled if done is None else done.union(settled)
        open_ = reached.where("low < high").select("group", "budget", "bucket", "before")
        if open_.isEmpty():
            break
    return (budgets.select("group").alias("b").join(done.alias("d"), F.expr("b.group <=> d.group"), "left")
            .select("b.group", F.coalesce("threshold", F.lit(1 << KEY_BITS)).alias("threshold")))
