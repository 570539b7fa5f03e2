"""From raw documents to a training mix, in five stages.

Each stage gets the documents that the one before it kept, as a Parquet table,
and works on all of them. Documents are matched with their verdicts by a hash of
id and text, so repeated ids, missing ids and repeated rows are all told apart by
what they say.

:func:`run` applies the stages to the ``documents`` table of a folder; ``labels``
and ``benchmark`` are read from the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import contamination, jaccard, language, mixing, quality
from encore.llm.shared import saved

LEAST_SCORE = 0.5  # share of the likelihood that a document's language needs


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids, texts and languages with a key, beside the whole row as ``doc``, so that other columns may have any name."""
    return docs.select("doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that the labelled documents speak."""
    found = language.identify(language.fit(docs))
    return (_keyed(docs).withColumn("found", found("text"))
            .where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_SCORE)).select("doc.*"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the importance sample draws: those that resemble texts labelled as good and not toxic."""
    target = quality.target_texts(_keyed(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    sample = quality.importance_sample(_keyed(docs), target, id_column="key")
    return _keyed(docs).join(sample.where("selected").select(F.col("id").alias("key")), "key", "left_semi").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all documents that resemble no other."""
    groups = jaccard.near_duplicates(_keyed(docs), id_column="key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return _keyed(docs).join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = contamination.benchmark_hits(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="key")
    return _keyed(docs).join(hits.where(F.size("spans") > 0).select(F.col("id").alias("key")), "key", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks, numbered by ``copy``.

    A column that was called ``copy`` before is replaced.
    """
    sized = mixing.with_size(docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "copy"]).alias("doc")))
    plan = mixing.mixture(saved(sized.select("source", "size", "key"), "sizes"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixing.mixed(sized, plan).where("copies > 0").select("doc.*", copies.alias("copy"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents in ``sf_dir``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
