"""Quality rules for documents: text statistics and lines that many documents of a host share.

Menus, cookie notices and other boilerplate repeat across the documents of one
host. Every line is normalised and hashed; a line that occurs in a larger share of
its host's distinct documents than allowed is removed, and a document that loses
most of its text that way is rejected. All steps are built-in column functions.

The text is read once. What later steps need of it, a few numbers and one hash
per line, goes to a work table, so only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words in a window that must not repeat within a text


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def normalised(text: Column) -> Column:
    """A text or line without the differences that templates make: letter case and numbers."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "0")


def _line_hash(line: Column, host: Column) -> Column:
    return F.xxhash64(host, F.trim(line))


def words(text: Column) -> Column:
    """The runs of anything but ASCII white space, in order."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _doubled(hashes: Column, width: int) -> Column:
    """Hashes of runs twice as long, from the hashes of all runs of ``width`` words."""
    size = F.size(hashes) - width
    return F.transform(F.slice(hashes, 1, F.greatest(size, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))


def _repeats(hashes: Column) -> Column:
    return F.size(F.array_distinct(hashes)) < F.size(hashes)


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once, from the hashes in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        twin = lambda e, j: F.coalesce(F.get(rows, j)["h"] == e["h"], F.lit(False))
        return F.transform(
            F.filter(rows, lambda e, j: twin(e, j - 1) | twin(e, j + 1)), lambda e: e["i"])

    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        F.sort_array(bound(placed, repeated)), start,
        lambda seen, i: F.struct(i.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("words")),
        lambda seen: seen["words"])


def with_text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in eight-word windows that occur at least
    twice in the text, the first time included. NULL counts as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    hashed = docs.withColumn("_words", words(whole)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_one": F.transform("_words", lambda w: F.xxhash64(w))}).drop("_words")
    # A window can only repeat if its first half does, so most texts need no hashes of whole windows.
    halves = (hashed.withColumn("_two", _doubled(F.col("_one"), 1))
              .withColumn("_four", _doubled(F.col("_two"), 2)).drop("_one", "_two"))
    windows = halves.withColumn("_eight", F.when(_repeats(F.col("_four")), _doubled(F.col("_four"), 4)))
    return windows.withColumn(
        "n_repeat_words", F.coalesce(F.when(_repeats(F.col("_eight")), _covered(F.col("_eight"))), F.lit(0)).cast("long")
    ).drop("_four", "_eight")


def line_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
               max_share: float = 0.01, max_documents: int = 4, min_left: float = 0.5,
               min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """One row per document: its statistics, its boilerplate lines, and whether it is kept.

    A line is removed if more than ``max_share`` of its host's distinct documents
    hold it, and more than ``max_documents`` of them. ``kept`` is false if the text has fewer than
    ``min_words`` words, if over ``max_repeated`` percent of them lie in repeated
    windows (both ``base_failed``), or if less than ``min_left`` of its
    characters remain. ``removed_lines`` holds hashes for :func:`without_lines`.

    NULL and empty texts fail the base rules. Documents without a host form one
    host. Rows that repeat an id are one document when lines are counted; a row
    without an id is a document of its own. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(host_column).alias("host"))
    host = F.col("host")
    lines = F.transform(
        F.filter(F.split(normalised(F.col("text")), "\n"), lambda line: line.rlike(WORD)),
        lambda line: F.struct(_line_hash(line, host).alias("line"), F.length(line).alias("chars")))
    base = saved(with_text_statistics(rows.withColumn("lines", lines), "text")
                 .withColumn("host", F.xxhash64("host")).drop("text")
                 .withColumn("row", F.monotonically_increasing_id()), "lines")

    each = base.select("row", "doc_id", "host", F.explode("lines").alias("at")).select("row", "doc_id", "host", "at.*")
    document = F.when(F.col("doc_id").isNull(), F.col("row")).otherwise(F.xxhash64("doc_id"))
    # In a smaller host, every line in more than max_documents documents exceeds the share too.
    large = (base.select("host", document.alias("document")).distinct()
             .groupBy("host").agg((max_share * F.count(F.lit(1))).alias("allowed"))
             .where(F.col("allowed") > max_documents))
    common = (each.select("line", "host", document.alias("document")).distinct()
              .groupBy("line", "host").agg(F.count(F.lit(1)).alias("documents"))
              .where(F.col("documents") > max_documents)
              .join(saved(large, "hosts"), "host", "left")
              .where(F.col("documents") > F.coalesce("allowed", F.lit(0.0))).select("line"))
    removed = (each.join(saved(common, "common"), "line").groupBy("row")
               .agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines")))

    total = F.aggregate("lines", F.lit(0).cast("long"), lambda sum_, line: sum_ + line["chars"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = total - F.coalesce("removed_chars", F.lit(0))
    return base.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= min_left * total)).alias("kept"),
        F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"), "removed_lines")


def without_lines(docs: DataFrame, rules: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  host_column: str = "source") -> DataFrame:
    """``docs`` that ``rules`` kept, with their boilerplate lines cut out of the text.

    Rows without an id are left out, because no verdict can be matched to them.
    """
    verdicts = (rules.where("kept").groupBy(F.col("doc_id").alias("_id"))
                .agg(F.flatten(F.collect_list("removed_lines")).alias("_removed")))
    kept = F.filter(F.split(F.col(text_column), "\n"),
                    lambda line: ~F.array_contains("_removed", _line_hash(normalised(line), F.col(host_column))))
    return (docs.join(verdicts, F.col(id_column) == F.col("_id"))
            .withColumn(text_column, F.array_join(kept, "\n")).drop("_id", "_removed"))


def boilerplate_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts for all documents: text statistics and lines shared across a source."""
    return line_rules(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("removed_lines")
