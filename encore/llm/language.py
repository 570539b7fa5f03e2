"""Language identification by known words first, then by ever shorter character n-grams.

A word that the model knows is scored by its log frequency in each language. A
word it does not know is scored by its character n-grams of the greatest length
of which it knows any: four characters, then three, two and one. Every word has
one vote, and the language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.shared import saved
from encore.llm.thresholds import KEY_BITS, hash_key
from encore.llm.wordhash import PLAIN_WORDS, Words, blocks

GRAMS = (4, 3, 2, 1)
UNKNOWN = "und"
_WORDS = 0  # the kind under which whole words are counted; n-grams count under their length


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language, for words (kind 0) and n-grams of each length."""

    languages: list[str]
    hashes: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]

    def known(self, kind: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes the model knows, and the row of ``scores`` for each."""
        table = self.hashes[kind]
        if not len(table):
            return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
        return table[at] == hashes, at


def _characters(words: Words, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the characters of the marked words start, and the word of each."""
    starts = np.flatnonzero((words.data & 0xC0) != 0x80)
    word = np.searchsorted(words.starts, starts, side="right") - 1
    inside = (word >= 0) & (starts < words.ends[word]) & of[word] if len(words.starts) else np.zeros(len(starts), bool)
    return starts[inside], word[inside]


def _grams(words: Words, starts: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters within one word, and the word of each."""
    if len(starts) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(word[:len(word) - n + 1] == word[n - 1:])
    after = np.minimum(at + n, len(starts) - 1)
    within = (at + n < len(starts)) & (word[after] == word[at])
    return words.spans(starts[at], np.where(within, starts[after], words.ends[word[at]])), word[at]


def _letters(words: Words) -> np.ndarray:
    """Whether each text has a letter; only texts without ASCII letters are decoded."""
    lower = words.data | 0x20
    total = np.concatenate([[0], np.cumsum((lower >= ord("a")) & (lower <= ord("z")))])
    first, last = words.first[:-1], words.first[1:]
    has = np.zeros(words.texts, dtype=bool)
    some = np.flatnonzero(last > first)
    has[some] = total[words.ends[last[some] - 1]] > total[words.starts[first[some]]]
    for i in some[~has[some]]:
        text = words.data[words.starts[first[i]]:words.ends[last[i] - 1]].tobytes().decode()
        has[i] = any(c.isalpha() for c in text)
    return has


def fit(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id",
        documents: int = 5000, vocabulary: int = 1 << 14) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled documents.

    At most about ``documents`` texts per language are read, picked by a hash of
    their id and text. Of each language, the ``vocabulary`` most frequent words
    are kept, and as many n-grams of each length, so that the model's size does
    not depend on the input and no language takes the place of another. Rows
    without a language or text teach nothing; repeated rows count again.
    """
    rows = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"),
                       hash_key(id_column, text_column).alias("key")).where("lang IS NOT NULL AND text IS NOT NULL")
    found = sorted(rows.groupBy("lang").count().collect())
    languages = [r["lang"] for r in found]
    if not found:
        empty = {k: np.empty(0, np.uint64) for k in (_WORDS, *GRAMS)}
        return LanguageModel([], empty, {k: np.empty((0, 0)) for k in empty})
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], int(min(1.0, documents / r["count"]) * (1 << KEY_BITS)))])
    index = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    sample = rows.where(F.col("key") <= share[F.col("lang")]).select(index[F.col("lang")].alias("lang"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(0).to_numpy()
            for words in blocks(batch.column(1), PLAIN_WORDS):
                spoken = lang[words.row:words.row + words.texts][words.owner()]
                starts, word = _characters(words, np.ones(len(words.starts), dtype=bool))
                for kind in (_WORDS, *GRAMS):
                    hashes, of = _grams(words, starts, word, kind) if kind else (words.hashes, np.arange(len(words.hashes)))
                    for k in np.unique(spoken):
                        distinct, n = np.unique(hashes[spoken[of] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(n), kind)), pa.array(distinct.view(np.int64)),
                             pa.array(np.full(len(n), k, np.int64)), pa.array(n)], ["kind", "hash", "lang", "n"])

    used = saved(sample.mapInArrow(count, "kind long, hash long, lang long, n long")
                 .groupBy("kind", "hash", "lang").agg(F.sum("n").alias("n")), "frequencies")
    frequent = (used.withColumn("place", F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "hash")))
                .where(F.col("place") <= vocabulary).select("kind", "hash").distinct())
    counts = (used.join(frequent, ["kind", "hash"]).groupBy("kind", "hash").agg(F.sum("n").alias("n"), *[
        F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))])
        .where("n > 1").toPandas())
    hashes, scores = {}, {}
    for kind in (_WORDS, *GRAMS):
        own = counts[counts["kind"] == kind]
        own = own.assign(hash=own["hash"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
        n = own[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64)
        total = np.maximum(n.sum(axis=0), 1)
        # What a language lacks is equally unlikely in all of them, however few texts a language has.
        hashes[kind], scores[kind] = own["hash"].to_numpy(np.uint64), np.log(n / total + 0.5 / total.max())
    return LanguageModel(languages, hashes, scores)


def _votes(words: Words, model: LanguageModel) -> np.ndarray:
    """Log scores of every text in every language."""
    votes = np.zeros((len(words.starts), len(model.languages)))
    known, at = model.known(_WORDS, words.hashes)
    votes[known] = model.scores[_WORDS][at[known]]
    starts, word = _characters(words, ~known)
    for n in GRAMS:
        hashes, of = _grams(words, starts, word, n)
        hit, at = model.known(n, hashes)
        of, at = of[hit], at[hit]
        times = np.bincount(of, minlength=len(votes))
        seen = times > 0
        for k in range(len(model.languages)):
            votes[seen, k] = np.bincount(of, weights=model.scores[n][at, k], minlength=len(votes))[seen] / times[seen]
        left = ~seen[word]
        starts, word = starts[left], word[left]
    return np.stack([np.bincount(words.owner(), weights=votes[:, k], minlength=words.texts)
                     for k in range(votes.shape[1])], axis=1)


def identify(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: text to struct (lang, score).

    ``score`` is the language's share of the likelihood, 0 to 1. A NULL text or
    one without a letter is 'und' with score 0, and so is every text if the model
    has learned no language. If languages tie, the first by name is given.
    Texts are judged whole, whatever their length, and equal texts alike.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for words in blocks(texts, PLAIN_WORDS):
            if not model.languages:
                names += [UNKNOWN] * words.texts
                scores.append(np.zeros(words.texts))
                continue
            votes = _votes(words, model)
            best = votes.argmax(axis=1)
            share = 1 / np.exp(votes - votes.max(axis=1, keepdims=True)).sum(axis=1)
            letters = _letters(words)
            names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            scores.append(np.where(letters, share, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]))],
                                          fields=list(kind))

    return predict


def in_held_out_third(id_column: str = "doc_id") -> Column:
    """Marks the documents that no model may learn from, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", in_held_out_third())
    model = fit(docs.where("NOT held_out"))
    return (docs.select("doc_id", "held_out", identify(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
