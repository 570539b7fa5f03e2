"""Runs of periodically repeated words inside texts, found online.

Words are appended one by one. Whenever a block of 2**k words is complete, it
becomes a catcher: it is compared with the latest words as they arrive, and where it
occurs again, at a distance of two to four block lengths, the match is extended to the left and the
moment is noted at which a square (two equal halves side by side) would be complete.
Squares that do complete grow into runs until a word breaks their period.

Most stretches of a text cannot hold a run, because too few neighbouring words have
occurred shortly before. Those are ruled out for a whole batch first; see ``stretches``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import slices
from encore.llm.wordhash import CASED_WORDS, Words, blocks

_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E687 % _PRIME

RUN = "struct<start:long,length:long,period:long>"


class SquareCatcher:
    """Finds the runs of a growing sequence of whole numbers.

    A run is a longest stretch with smallest period ``q`` and at least ``least``
    and ``times * q`` items. With a ``longest`` period, longer ones are not sought.
    Each item costs a time logarithmic in that period.
    """

    def __init__(self, least: int = 6, times: int = 4, longest: int | None = None):
        self.least, self.times, self.longest = least, max(times, 2), longest
        self.items: list[int] = []
        self.sums, self.powers = [0], [1]
        self.blocks: list[list[int]] = []  # per level, the hash of each complete block
        self.due: dict[int, list[tuple[int, int]]] = {}  # when a square is complete: its start and period
        self.open: dict[int, int] = {}  # period to start of the runs that still go on
        self.runs: list[tuple[int, int, int]] = []  # start, length, period

    def _hash(self, start: int, end: int) -> int:
        return (self.sums[end] - self.sums[start] * self.powers[end - start]) % _PRIME

    def _known(self, start: int, period: int) -> bool:
        """Whether a run that goes on covers ``start`` and explains this period."""
        for shorter, begun in self.open.items():
            if begun <= start and period % shorter == 0:
                return True
        return False

    def append(self, item: int) -> None:
        items, sums = self.items, self.sums
        items.append(item)
        sums.append((sums[-1] * _BASE + item + 1) % _PRIME)
        self.powers.append(self.powers[-1] * _BASE % _PRIME)
        n = len(items)
        if self.open:
            for period in [p for p in self.open if items[-1 - p] != item]:
                self._close(period, n - 1)
        if n in self.due:
            for start, period in sorted(self.due.pop(n), key=lambda square: square[1]):
                half = start + period
                if not self._known(start, period) and items[start:half] == items[half:n]:
                    self.open[period] = start
        size, level = 1, 0
        while size <= n and (self.longest is None or 2 * size - 1 <= self.longest):
            latest = self._hash(n - size, n)
            if level == len(self.blocks):
                self.blocks.append([])
            # Two blocks ended between 2 * size - 1 and 4 * size - 2 items ago.
            complete, newest = self.blocks[level], (n - 2 * size + 1) // size - 1
            for block in (newest - 1, newest):
                if block >= 0 and complete[block] == latest:
                    self._catch(block * size, n - (block + 1) * size, size)
            if n % size == 0:
                complete.append(latest)
            size, level = 2 * size, level + 1

    def _catch(self, at: int, period: int, size: int) -> None:
        """The block at ``at`` occurs again ``period`` items later: note when its square would be complete."""
        if self._known(at, period):
            return
        reach = min(size, at)
        before = bisect_left(range(1, reach + 1), True, key=lambda k: self._hash(at - k, at) != self._hash(at + period - k, at + period))
        if before == size:
            return  # the block before this one has caught it already
        start, n = at - before, len(self.items)
        if start + 2 * period > n:
            self.due.setdefault(start + 2 * period, []).append((start, period))
        elif self.items[start:start + period] == self.items[start + period:start + 2 * period]:
            self.open[period] = start

    def _close(self, period: int, end: int) -> None:
        start = self.open.pop(period)
        if end - start >= max(self.least, self.times * period):
            self.runs.append((start, end - start, period))

    def finish(self) -> list[tuple[int, int, int]]:
        """End the sequence; all runs by start, then period."""
        for period in list(self.open):
            self._close(period, len(self.items))
        return sorted(self.runs, key=lambda run: (run[0], run[2]))


def stretches(words: Words, least: int, times: int) -> list[tuple[int, int]]:
    """Stretches of words, within texts, outside which no run can lie.

    All but the first ``q`` words of a run have an equal word at most ``q`` places
    before. So for each power of two D, a run with a period of D/2 to D shows as a
    series of at least ``(times - 1) * q`` words whose last occurrence is at most D places back.
    """
    n = len(words.hashes)
    order = np.argsort(words.hashes, kind="stable")
    same = words.hashes[order[1:]] == words.hashes[order[:-1]]
    back = np.full(n, n + 1, dtype=np.int64)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    begins = words.first[:-1][words.owner()]
    back[np.arange(n) - back < begins] = n + 1

    found, distance, longest = [], 1, int(words.counts.max(initial=0))
    while distance // 2 * times < longest:
        near = np.flatnonzero(np.diff(np.concatenate([[False], back <= distance, [False]]).astype(np.int8)))
        start, end = near[::2], near[1::2]
        shortest = distance // 2 + 1  # the smallest period of this step
        kept = end - start >= max((times - 1) * shortest, least - distance)
        found.append(np.stack([np.maximum(start[kept] - distance, begins[start[kept]]), end[kept]], axis=1))
        distance *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(np.concatenate([np.empty((0, 2), np.int64), *found]).tolist()):
        if merged and start < merged[-1][1] and begins[start] == begins[merged[-1][0]]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def text_runs(words: Words, least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text of a block, in word numbers of that text."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(words.texts)]
    for start, end in stretches(words, least, times):
        text = int(words.owner()[start])
        catcher = SquareCatcher(least, times, longest=(end - start) // times)
        numbers = np.unique(words.hashes[start:end], return_inverse=True)[1]
        for number in numbers.tolist():
            catcher.append(number)
        offset = start - int(words.first[text])
        runs[text] += [(offset + s, length, period) for s, length, period in catcher.finish()]
    return runs


def without_repeats(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by single spaces, keeping only the first period of every run."""
    words = (text or "").encode().split()  # bytes are split at ASCII white space only
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 6,
                  times: int = 4) -> DataFrame:
    """Find stretches in which a text repeats itself: (id, runs, text), one row per document.

    ``runs`` lists, by start and then period, every stretch of at least ``least``
    words and ``times`` (two or more) periods that no neighbouring word continues;
    words count from 0 and compare by their exact characters. ``text`` has its
    words joined by single spaces, and of each run only the first period.
    NULL, empty and blank texts have no runs and become ''. Repeated rows and ids
    each give their own row; long texts are handled whole.
    """
    if times < 2:
        raise ValueError("a run has at least two periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                runs = [r for words in blocks(texts, CASED_WORDS) for r in text_runs(words, least, times)]
                short = [without_repeats(text.as_py(), own) for text, own in zip(texts, runs)]
                found = pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs],
                                 pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), found, pa.array(short, pa.string())],
                                                 ["id", "runs", "text"])
                at += len(texts)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, runs array<{RUN}>, text string")


def run_report(found: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest of them, and checksums of all runs and of the shortened text."""
    # The longest run; ties go to the smallest start, then to the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                                                 (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumn("longest", longest)
            .select("id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    "longest.length", (-F.col("longest.shorter")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
