"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Each step gives a node the smallest label among its neighbours and then the
    label of that label, so distances halve and the steps grow with the
    logarithm of the longest path. It ends when no link joins two labels. Links
    with a NULL end are ignored; repeated links and loops change nothing.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    both = saved(ends.union(ends.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
                   "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node", "left").select(
            "node", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        step = saved(lower.join(jump, "via", "left").select(
            "node", F.least("via", "next").alias("component"), "old"), "labels")
        if step.where("component <> old").isEmpty():
            return step.select("node", "component")
        labels = step.select("node", "component")
