"""Helpers that several operators share: work tables, row keys, bounded summaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.wordhash import WordRule, blocks
from encore.session import fresh_dir

#: Slots of a frequency sketch. More slots sharpen the order of rare shingles, never the results.
SKETCH_BITS = 18
#: Bits of a membership filter: 2 MB, whatever the number of members.
FILTER_BITS = 24


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage, gives later joins a measured size, and survives a
    lost executor. The files lie below ``spark.checkpoint.dir`` and stay there
    until that folder is cleaned, because the caller's result may still read them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row(df: DataFrame, name: str = "row") -> DataFrame:
    """Number the rows so that repeated ids stay apart; stable only once the result is saved."""
    return df.withColumn(name, F.monotonically_increasing_id())


def frequency_sketch(docs: DataFrame, text: str, rule: WordRule, widths: list[int]) -> np.ndarray:
    """How often shingles occur in all texts, summed per hash slot.

    Every text is counted. The result has 2**SKETCH_BITS numbers whatever the
    input, so it can be sent to every task; it only orders shingles by rarity.
    """
    size = 1 << SKETCH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for words in blocks(batch.column(0), rule):
                for width in widths:
                    hashes, _ = words.shingles(width)
                    total += np.bincount(slots(hashes), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "n"])

    counts = (docs.select(text).mapInArrow(count, "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    sketch = np.zeros(size, dtype=np.int64)
    sketch[counts["slot"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    return sketch


def slices(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """Cut an Arrow text column, between texts, into parts of about ``most_bytes``, so memory follows the longest text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            # Copied, because some text kernels go wrong on a slice that was cast to another width.
            yield pa.concat_arrays([texts.slice(start, end - start)])


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def membership(df: DataFrame, column: str) -> np.ndarray:
    """A bit per hashed value of a bigint column, set where the value may be present.

    Spark ORs the bits together in 64-bit words, so at most 2**FILTER_BITS / 64
    rows come back. The filter lets some strangers through; an exact join follows.
    """
    bit = F.pmod(F.col(column), F.lit(1 << FILTER_BITS))
    words = (df.where(F.col(column).isNotNull())
             .select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    packed = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    packed[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return packed


def may_contain(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of these bigint values the membership filter lets through."""
    at = values.astype(np.int64) & ((1 << FILTER_BITS) - 1)
    return (packed[at >> 6] >> (at & 63)) & 1 == 1
