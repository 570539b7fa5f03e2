"""Equi-joins that stay balanced when one key holds a large share of the rows.

A song can take a third of all plays; joined plainly, every play of it lands
in one shuffle partition. ``salted_join`` spreads such keys:

1. hot keys are found on a sample of the left side (a key with a large share
   of rows is certain to show up); the list holds at most 1 / min_share keys,
   so it is broadcast;
2. left rows of hot keys get a salt in [0, salts) from a hash of the whole
   row (deterministic, so a recomputed task salts the same way); other rows
   get salt 0;
3. right rows of hot keys are copied once per salt; other rows keep salt 0;
4. the join runs on the keys plus the salt.

Which keys count as hot only changes how the work is spread, never the
result, so the sample needs no exactness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DEFAULT_SALTS = 32
SAMPLE_FRACTION = 0.01
MIN_SHARE = 0.001


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = MIN_SHARE,
             fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Keys holding at least ``min_share`` of a sample's rows: at most 1 / min_share rows.

    One action over a sample of the key columns: the key counts are shuffled
    once and read twice (the exchange is reused), once for the top
    1 / min_share keys and once for the sample's total, and only that bounded
    list and one number come back to the driver.
    """
    spark = df.sparkSession
    limit = max(1, int(1 / min_share))
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    sample = df.select(*keys).sample(fraction=fraction, seed=seed).where(present)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc()).limit(limit).withColumn("_total", F.lit(False))
    total = counts.agg(F.sum("_n").alias("_n")).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in sample.schema.fields],
        "_n", F.lit(True).alias("_total"))
    rows = top.unionByName(total).collect()
    sampled = sum(r["_n"] or 0 for r in rows if r["_total"])
    threshold = max(2.0, sampled * min_share)
    hot = [tuple(r[k] for k in keys) for r in rows if not r["_total"] and r["_n"] >= threshold]
    return spark.createDataFrame(hot, sample.schema)


def _tag(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """``df`` with a boolean ``_hot``: whether its key is in the (broadcast) hot list."""
    marks = F.broadcast(hot.select(*[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(hot.columns)],
                                   F.lit(True).alias("_hot")))
    cond = reduce(lambda a, b: a & b,
                  [df[k] == marks[f"_hot_{i}"] for i, k in enumerate(keys)])
    tagged = df.join(marks, cond, "left")
    return tagged.select(*df.columns, F.coalesce(F.col("_hot"), F.lit(False)).alias("_hot"))


def salted_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                right_keys: Sequence[str], how: str = "left", salts: int = DEFAULT_SALTS,
                min_share: float = MIN_SHARE, fraction: float = SAMPLE_FRACTION,
                extra: Column | None = None, sample_from: DataFrame | None = None) -> DataFrame:
    """``left`` joined to ``right`` on left_keys == right_keys (and ``extra``), hot keys salted.

    The output has left's and right's columns, like a plain join. ``how`` may
    be 'inner' or 'left'. ``sample_from`` (columns named like ``left_keys``)
    is where hot keys are looked for when ``left`` is costly to compute, for
    example the raw rows a deduplicated ``left`` came from; by default
    ``left`` itself is sampled.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    source = left if sample_from is None else sample_from
    hot = hot_keys(source, left_keys, min_share, fraction)
    # The hot list is at most 1 / min_share rows, so broadcasting it is bounded by construction.
    lt = _tag(left, left_keys, hot).withColumn(
        "_salt_l", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                                                 F.lit(salts))).otherwise(F.lit(0))).drop("_hot")
    rt = _tag(right, right_keys, hot.toDF(*right_keys)).withColumn(
        "_salt_r", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                             .otherwise(F.array(F.lit(0))))).drop("_hot")
    cond = reduce(lambda a, b: a & b, [lt[lk] == rt[rk] for lk, rk in zip(left_keys, right_keys)])
    cond = cond & (lt["_salt_l"] == rt["_salt_r"])
    if extra is not None:
        cond = cond & extra
    return lt.join(rt, cond, how).drop("_salt_l", "_salt_r")
