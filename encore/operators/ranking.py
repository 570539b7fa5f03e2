"""Top-k with ties kept, without sorting every row of a group in one task.

rank = 1 + number of items in the group with a larger value. Items are first
reduced to one row per (group, value) with its item count; the ranking window
runs over those distinct values only, and the surviving (group, value) pairs
are joined back to the items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, groups: Sequence[str], value: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank by descending ``value`` within ``groups`` is at most k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    per_value = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    if groups:
        w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    else:
        # Any value above one of the k largest distinct values is itself among them,
        # so ranking those k rows (a distributed top-k) is exact.
        per_value = per_value.orderBy(F.col(value).desc()).limit(k)
        w = Window.orderBy(F.col(value).desc())
    ahead = per_value.withColumn(
        rank_col,
        (F.lit(1) + F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0))).cast("int"))
    kept = ahead.where(F.col(rank_col) <= k).select(*groups, value, rank_col)
    if not groups:
        # At most k distinct values survive: a bounded table, broadcast to every task.
        kept = F.broadcast(kept)
    return df.join(kept, [*groups, value])
