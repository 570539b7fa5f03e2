"""Quality selection by importance resampling over hashed n-grams.

Two generative models, one of good texts and one of all texts, count hashed words
and word pairs in a fixed number of slots. A text's importance weight is the log
ratio of its likelihoods under the two. Gumbel noise on the weights turns a plain
top-k into a sample drawn in proportion to them; k is found by histograms of the
noisy weights, so nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import frequency_sketch, saved, slots
from encore.llm.thresholds import KEY_BITS, hash_key, thresholds
from encore.llm.wordhash import SPACED_WORDS, blocks

WIDTHS = [1, 2]
#: Counts that a slot must outweigh before the two models differ much there.
PRIOR = 10.0
_SCALE = 1 << 20  # steps per unit of weight when weights become whole-number keys


def log_ratios(docs: DataFrame, good: DataFrame, text_column: str = "text") -> np.ndarray:
    """Per slot, the log of how much likelier its n-grams are in good texts than in all texts.

    Every text of ``docs`` is counted. Slots that good texts should fill but
    rarely do are negative; slots with little evidence stay near zero.
    """
    every = frequency_sketch(docs, text_column, SPACED_WORDS, WIDTHS).astype(np.float64)
    target = frequency_sketch(good, text_column, SPACED_WORDS, WIDTHS).astype(np.float64)
    expected = every * (target.sum() / max(every.sum(), 1.0))
    return np.log((target + PRIOR) / (expected + PRIOR))


def weigher(ratios: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function: text to struct (ratios, grams), the sum and number of log ratios per n-gram width."""

    @F.arrow_udf("ratios array<double>, grams array<long>")
    def weigh(texts: pa.Array) -> pa.Array:
        totals, counts = [np.empty((0, len(WIDTHS)))], [np.empty((0, len(WIDTHS)), np.int64)]
        for words in blocks(texts, SPACED_WORDS):
            shingles = [words.shingles(width) for width in WIDTHS]
            owners = [words.owner()[at] for _, at in shingles]
            totals.append(np.stack([np.bincount(owner, weights=ratios[slots(hashes)], minlength=words.texts)
                                    for (hashes, _), owner in zip(shingles, owners)], axis=1))
            counts.append(np.stack([np.bincount(owner, minlength=words.texts) for owner in owners], axis=1))
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(WIDTHS))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).ravel())) for part in (totals, counts)],
            names=["ratios", "grams"])

    return weigh


def target_texts(docs: DataFrame, labels: DataFrame, documents: int = 20_000) -> DataFrame:
    """Documents labelled as good and not toxic, at most ``documents`` of them, picked by a hash of their id."""
    good = (labels.groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
            .where("good").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    return docs.join(F.broadcast(good), "doc_id", "left_semi")


def importance_sample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      group_column: str = "lang", budget: int | None = None, lost: float = 0.01, seed: int = 0) -> DataFrame:
    """Sample the documents that resemble the ``target`` texts: (id, weight, selected), one row per document.

    ``weight`` is the log ratio of the two models per square root of n-grams,
    relative to a typical target text of the same group, so long texts and
    frequent languages have no head start; of words and word pairs, the lower
    weight counts. Standard Gumbel noise on the weights makes the ``budget``
    highest ones a sample without replacement in proportion to exp(weight);
    another ``seed`` draws another one.

    Half of the target texts make the model. The others show how unseen good texts
    are weighted: without a ``budget``, as many documents are drawn as have the
    weight of all but the lowest share ``lost`` of them.

    NULL and blank texts have no weight and are never selected. Rows that agree
    in id and text share their fate. A group without target texts is measured
    against all of them; with too few to measure, every text is selected.
    """
    half = F.pmod(F.xxhash64(id_column, F.lit("half")), F.lit(2))
    weigh = weigher(log_ratios(docs, target.where(half == 0), text_column))
    mean = lambda k: F.when(F.col("grams")[k] > 0, F.col("ratios")[k] / F.col("grams")[k])
    each = range(len(WIDTHS))
    unseen = saved(target.where(half == 1).select(F.col(group_column).alias("grp"), weigh(text_column).alias("w"))
                   .select("grp", "w.*"), "target")
    usual = lambda k: F.median(mean(k)).alias(f"usual{k}")
    typical = unseen.groupBy(F.col("grp").alias("_grp")).agg(*[usual(k) for k in each])
    overall = unseen.agg(*[usual(k) for k in each]).first()

    def relative(df: DataFrame) -> DataFrame:
        joined = df.join(typical, F.expr("grp <=> _grp"), "left")
        return joined.withColumns({f"z{k}": (mean(k) - F.coalesce(f"usual{k}", F.lit(overall[k] or 0.0))) * F.sqrt(F.col("grams")[k])
                                   for k in each}).drop("_grp", *[f"usual{k}" for k in each])

    spread = relative(unseen).agg(*[F.median(F.abs(f"z{k}")) for k in each]).first()
    weight = F.least(*[F.col(f"z{k}") / (spread[k] or 1.0) for k in each], F.lit(None).cast("double"))
    least = relative(unseen).agg(F.percentile(weight, F.lit(lost))).first()[0]

    scored = docs.select(F.col(id_column).alias("id"), F.col(group_column).alias("grp"),
                         hash_key(id_column, text_column, F.lit(seed)).alias("hash"), weigh(text_column).alias("w"))
    uniform = (F.col("hash") + 0.5) / F.lit(float(1 << KEY_BITS))
    noisy = F.col("weight") - F.log(-F.log(uniform))
    rows = saved(relative(scored.select("id", "grp", "hash", "w.*")).withColumn("weight", weight)
                 .withColumn("key", ((F.lit(float(1 << 30)) - noisy) * _SCALE).cast("long"))
                 .select("id", "weight", "key"), "weights")

    k = budget if budget is not None else rows.where(F.col("weight") >= (least if least is not None else float("-inf"))).count()
    goal = docs.sparkSession.range(1).select(F.lit(0).alias("group"), F.lit(float(k)).alias("budget"))
    drawn = rows.where("weight IS NOT NULL").select(F.lit(0).alias("group"), "key", F.lit(1).alias("size"))
    cut = thresholds(drawn, goal).first()["threshold"]
    return rows.select("id", "weight", F.coalesce(F.col("key") < cut, F.lit(False)).alias("selected"))


def selected_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its importance weight and whether the quality sample takes it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = target_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return importance_sample(docs, target).withColumnRenamed("id", "doc_id")
