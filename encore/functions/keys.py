"""Dense surrogate keys that do not depend on partitioning.

A global ``row_number()`` without PARTITION BY funnels every row through one
task. Instead the input is checkpointed once, then range-partitioned on the
full ordering (so even a hot timestamp spreads over partitions, since the
later columns break ties), sorted within each partition and checkpointed to
the shared checkpoint folder, so both passes below read identical data and a
lost executor only recomputes its own part. One small aggregate counts rows per partition; a running sum
over those counts (one row per partition, a bound we choose) gives each
partition its offset, which is broadcast back. The key is that offset plus the
row's position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import shuffle_partitions, work_root

_POS_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def ordering(columns: Sequence[str]) -> list[Column]:
    """Ascending order with NULLs last; strings compare by code point."""
    return [F.col(c).asc_nulls_last() for c in columns]


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+step, ... following ``order_by`` (NULLs last).

    Rows equal in every ``order_by`` column are interchangeable; pass all
    columns to make the assignment repeatable.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or shuffle_partitions(spark)
    keys = ordering(order_by)
    # Range partitioning first runs a sampling job over its input; the input is
    # usually a join (the fact build), so it is written once and both the
    # sample and the shuffle read the written rows instead of joining twice.
    source = df.checkpoint()
    placed = (
        source.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        )
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    keyed = placed.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.lit(start) + (F.col("_offset") + F.col("_pos")) * F.lit(step)).cast("bigint"),
    )
    return keyed.select(name, *[c for c in df.columns if c != name])
