"""Benchmark passages in documents: a prefix-filtered set join with exact checks.

Every benchmark item is cut into windows of ten consecutive words. A document
holds a window only if it holds every shingle (five consecutive words) of it, so
one shingle per window is enough to find candidates:

1. Shingles are ordered by how often they occur in all documents.
2. Of each window only its rarest shingle, the necessary prefix, takes part in
   the join; its place in the window bounds where the window can lie in the text.
3. A candidate counts only if the words themselves agree, one by one.

Documents are hashed where they lie. Only shingles that pass a membership filter
of fixed size leave the task, with the few words around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import frequency_sketch, may_contain, membership, saved, slots
from encore.llm.wordhash import PLAIN_WORDS, Words, blocks

_WINDOWS = "token long, windows array<struct<item: string, offset: int, words: array<string>>>"
_FOUND = "id {id}, n_words long, found array<struct<token: long, at: int, before: int, words: array<string>>>"


def _spelled(words: Words) -> list[str]:
    """The words of a block as text, A-Z lower-cased."""
    text = words.data.tobytes().lower()  # bytes.lower changes A-Z only
    return [text[a:b].decode() for a, b in zip(words.starts.tolist(), words.ends.tolist())]


def _widths(benchmark: DataFrame, text: str, window: int, width: int) -> list[int]:
    """Shingle widths in use: items of fewer words than ``width`` are one short shingle."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(0), PLAIN_WORDS):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.minimum(words.counts, width)))], ["width"])

    found = benchmark.select(text).mapInArrow(sizes, "width long").distinct().collect()
    return sorted(row.width for row in found if row.width)


def _prefix_tokens(benchmark: DataFrame, item: str, text: str, window: int, widths: list[int],
                   sketch: np.ndarray) -> DataFrame:
    """Per rarest shingle: the windows that it stands for, and where it lies in them."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(1), PLAIN_WORDS):
                spelled = _spelled(words)
                items = batch.column(0).slice(words.row, words.texts).to_pylist()
                shingles = {w: dict(zip(at.tolist(), hashes)) for w in widths for hashes, at in [words.shingles(w)]}
                tokens, windows = [], []
                for i, n in enumerate(words.counts.tolist()):
                    width, size = min(n, max(widths)), min(n, window)
                    for start in range(words.first[i], words.first[i + 1] - size + 1) if n else ():
                        places = range(start, start + size - width + 1)
                        hashes = np.array([shingles[width][at] for at in places])
                        rarest = min(range(len(places)), key=lambda k: (sketch[slots(hashes[k])], hashes[k]))
                        tokens.append(int(hashes[rarest].view(np.int64)))
                        windows.append({"item": items[i], "offset": rarest, "words": spelled[start:start + size]})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens, pa.int64()),
                     pa.array(windows, pa.struct([("item", pa.string()), ("offset", pa.int32()), ("words", pa.list_(pa.string()))]))],
                    ["token", "window"])

    flat = (benchmark.select(F.col(item).cast("string"), text)
            .mapInArrow(task, "token long, window struct<item: string, offset: int, words: array<string>>"))
    return flat.groupBy("token").agg(F.collect_set("window").alias("windows"))


def _candidates(docs: DataFrame, wanted: np.ndarray, window: int, widths: list[int]) -> DataFrame:
    """Per document: its number of words, and the shingles that may begin a match with the words around them."""
    found_type = pa.list_(pa.struct([("token", pa.int64()), ("at", pa.int32()), ("before", pa.int32()),
                                     ("words", pa.list_(pa.string()))]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(1), PLAIN_WORDS):
                found: list[list | None] = [None] * words.texts
                text = None
                for width in widths:
                    hashes, at = words.shingles(width)
                    tokens = hashes.view(np.int64)
                    for k in np.flatnonzero(may_contain(wanted, tokens)).tolist():
                        text = text or words.data.tobytes().lower()
                        place = int(at[k])
                        i = int(words.owner()[place])
                        low = max(int(words.first[i]), place - (window - width))
                        high = min(int(words.first[i + 1]), place + window)
                        found[i] = found[i] or []
                        found[i].append({
                            "token": int(tokens[k]), "at": place - int(words.first[i]), "before": place - low,
                            "words": [text[a:b].decode() for a, b in zip(words.starts[low:high], words.ends[low:high])]})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, words.texts), pa.array(words.counts, pa.int64()),
                     pa.array(found, found_type)], ["id", "n_words", "found"])

    return docs.mapInArrow(task, _FOUND.format(id=docs.schema["id"].dataType.simpleString()))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text", window: int = 10, width: int = 5) -> DataFrame:
    """Where documents hold passages of a benchmark: (id, n_words, spans, items), one row per document.

    ``spans`` lists (first word, words) of every window found, ``items`` the
    ids, as text, of the items they come from. Words are runs of letters, digits
    and non-ASCII characters, A-Z lower-cased. An item of fewer words than a
    window is one window; an item without words matches nothing.

    NULL and empty texts have no words and no spans. Repeated rows are searched
    each for itself. Items without an id count as hits but name no item. An
    empty benchmark or an empty table gives no spans or no rows.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    widths = _widths(benchmark, item_text, window, width)
    sketch = frequency_sketch(docs, "text", PLAIN_WORDS, widths)
    tokens = saved(_prefix_tokens(benchmark, item_column, item_text, window, widths, sketch), "windows")
    rows = saved(_candidates(docs, membership(tokens, "token"), window, widths)
                 .withColumn("row", F.monotonically_increasing_id()), "candidates")

    first = lambda w: F.col("c.at") - w["offset"]
    fits = lambda w: (
        (first(w) >= 0) & (first(w) + F.size(w["words"]) <= F.col("n_words"))
        & (F.slice("c.words", F.greatest(F.col("c.before") - w["offset"], F.lit(0)) + 1, F.size(w["words"])) == w["words"]))
    matched = (rows.select("row", "n_words", F.explode("found").alias("c")).withColumn("token", F.col("c.token"))
               .join(tokens, "token")
               .select("row", F.transform(F.filter("windows", fits), lambda w: F.struct(
                   first(w).alias("first"), F.size(w["words"]).alias("words"), w["item"].alias("item"))).alias("hits"))
               .where(F.size("hits") > 0))
    hits = matched.groupBy("row").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    return rows.join(hits, "row", "left").select(
        "id", "n_words",
        F.coalesce(F.sort_array(F.array_distinct(F.transform("hits", lambda h: F.struct(h["first"], h["words"])))),
                   empty("struct<first: int, words: int>")).alias("spans"),
        F.coalesce(F.sort_array(F.array_distinct(F.filter(F.col("hits.item"), lambda i: i.isNotNull()))),
                   empty("string")).alias("items"))


def words_covered(spans):
    """How many words lie in at least one of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        spans, start,
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["first"] + s["words"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), s["first"] + s["words"] - F.greatest(seen["end"], s["first"]))).alias("words")),
        lambda seen: seen["words"]).cast("long")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words, and of the benchmark items, that benchmark windows hit."""
    found = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", words_covered(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
