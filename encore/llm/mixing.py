"""Mixing sources to target weights by hash thresholds.

Each source gets a share of the words by its weight. A source that has fewer
words than its target is repeated, up to a limit; what the limit leaves over goes
to the other sources. Whole repeats take every document; the rest of a target is
filled with the documents whose hash lies below a threshold, so a document is in
or out by its own hash and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.lines import words
from encore.llm.shared import saved
from encore.llm.thresholds import hash_key, thresholds


def repeating_weights(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in the order of their names."""
    return (F.pmod(rank - 1, F.lit(3)) + 1).cast("double")


def targets(sized: DataFrame, weights=repeating_weights, most: int = 3) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    The targets add up to the size of all rows and follow the weights, but none
    is over ``most`` times its source's size; the excess is shared among the others.
    Sources are ranked by code point, NULL last. There is one row per source, so
    the ordered steps below see a short table however many documents there are.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sums.withColumn("weight", weights(F.row_number().over(by_name))).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight. The level is the target per weight
    # once all before a source are at their limit; the first that it does not exceed sets it for the rest.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    shared = (ranked.withColumn("level", level)
              .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
              .withColumn("level", F.first("level", ignorenulls=True).over(
                  order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return shared.select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(
        F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def mixture(sized: DataFrame, weights=repeating_weights, most: int = 3) -> DataFrame:
    """Per source: its size, its target, whole ``repeats`` and the hash ``threshold`` for one more.

    ``sized`` has source, key and size, one row per document (see :func:`with_size`).
    """
    goals = saved(targets(sized, weights, most).withColumn(
        "repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)), "targets")
    rest = goals.select(F.col("source").alias("group"),
                        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"))
    cuts = thresholds(sized.select(F.col("source").alias("group"), "key", "size"), rest)
    return saved(goals.alias("g").join(cuts.alias("c"), F.expr("g.source <=> c.group")).select("g.*", "threshold"), "mixture")


def with_size(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``size``, the number of words, and ``key``, a hash of id and text. NULL has no words.

    Columns that had these names before are replaced.
    """
    return docs.withColumns({"size": F.coalesce(F.size(words(F.col(text_column))), F.lit(0)).cast("long"),
                             "key": hash_key(id_column, text_column)})


def mixed(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its source's ``source_size`` and ``target``, and how many ``copies`` the mix takes.

    Rows that agree in id and text are taken or left together. An empty table
    gives an empty mix. Columns that had these three names before are replaced.
    """
    plan = plan.select(F.struct("*").alias("_plan"))
    return (sized.join(plan, F.expr("source <=> _plan.source"))
            .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"),
                          "copies": F.col("_plan.repeats") + (F.col("key") < F.col("_plan.threshold")).cast("long")})
            .drop("_plan"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources by repeating weights takes of it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = saved(with_size(docs).select("doc_id", "source", "size", "key"), "sizes")
    return mixed(sized, mixture(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
