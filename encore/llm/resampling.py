"""Importance resampling towards a target distribution, with Arrow's own text kernels.

Texts are split, flattened and dictionary-encoded by Arrow; neighbouring dictionary
indices form word pairs, so a feature's checksum is taken once per distinct word or
pair of a block. Feature counts per checksum bucket, of all texts and of the target
texts, give each bucket a gain. A document's weight is the mean gain of its features,
and Gumbel noise derived from its id turns the highest scores into a random sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import with_surrogate_key
from encore.llm.shared import saved, slices

#: What separates words: all ASCII characters but letters and digits. Arrow lower-cases A-Z first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


@dataclass
class Features:
    """The words and word pairs of some texts, as buckets.

    ``first[i]`` to ``first[i + 1]`` are the places of text ``i``. ``words`` has a
    bucket per place; ``pairs`` has those of the places in ``starts``, where a
    word and its successor belong to the same text.
    """

    first: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    starts: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def n_features(self) -> np.ndarray:
        return np.maximum(2 * self.n_words - 1, 0)


def features(texts: pa.Array, buckets: int) -> Features:
    """Split texts into words and give every word and word pair its checksum bucket; NULL has no words."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")), SEPARATORS)
    encoded = pc.list_flatten(parts).dictionary_encode()
    owner, index = pc.list_parent_indices(parts).to_numpy(), encoded.indices.to_numpy()
    # A separator at either end of a text leaves an empty part there.
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[index] if len(index) else np.empty(0, bool)
    owner, index = owner[filled], index[filled].astype(np.int64)
    words = np.array(encoded.dictionary.cast(pa.large_binary()).to_pylist() + [None], dtype=object)[:-1]

    starts = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = pa.array(index[starts] * len(words) + index[starts + 1]).dictionary_encode()
    left, right = np.divmod(pairs.dictionary.to_numpy(), max(len(words), 1))
    # The checksum of a pair goes on from that of its first word and a space.
    opened = np.fromiter((crc32(word + b" ") for word in words), np.int64, len(words))
    bucket = lambda sums, n: np.fromiter(sums, np.int64, n) % buckets
    return Features(np.searchsorted(owner, np.arange(len(texts) + 1)), bucket(map(crc32, words), len(words))[index],
                    bucket(map(crc32, words[right], opened[left].tolist()), len(left))[pairs.indices.to_numpy()], starts)


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                found = features(texts, buckets)
                total += np.bincount(found.words, minlength=buckets) + np.bincount(found.pairs, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = docs.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over its share in all texts, rounded down."""
    s_all, t_all, n = float(every.sum()), float(target.sum()), len(every)
    return np.array([floor(1000 * log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(every.tolist(), target.tolist())], dtype=np.int64)


def weigher(gains: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function: text to struct (n_words, n_features, weight), the weight being the mean gain, rounded down."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = [[np.empty(0, np.int64)] for _ in range(3)]
        for part in slices(texts):
            found = features(part, len(gains))
            gain = gains[found.words]
            gain[found.starts] += gains[found.pairs]
            running = np.concatenate([[0], np.cumsum(gain)])
            total = running[found.first[1:]] - running[found.first[:-1]]
            for column, values in zip(columns, (found.n_words, found.n_features, total // np.maximum(found.n_features, 1))):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, rounded down; the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 25,
             least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents so that the sample's features resemble those of ``target``.

    Returns (id, n_words, n_features, weight, score, rank), one row per document;
    ``rank`` counts the drawn documents from 1, highest score first, and is NULL for
    the others. Only documents with ``least_words`` words take part; ties go to the
    smaller id. NULL, empty and blank texts have weight 0 and are never drawn.
    Repeated rows each take part, next to each other. Without documents the result
    is empty; without target texts the most frequent buckets lose most.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, text_column, buckets))
    own = docs.select(F.col(id_column).alias("id"), weigher(gains)(text_column).alias("found"))
    scored = saved(own.select("id", "found.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    ordered = scored.withColumns({"short": F.col("n_words") < least_words, "low": -F.col("score")})
    ranked = with_surrogate_key(ordered, "place", ["short", "low", "id", "weight", "n_features"])
    return ranked.select("id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark's texts, and its rank if the sample draws it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    drawn = resample(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
