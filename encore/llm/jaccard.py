"""Near-duplicate documents: an exact n-gram Jaccard join over prefix trees.

Every document is the set of its word n-grams, held in one global order, rare
n-grams first. Sets that begin alike share a path from the root of a prefix tree.

1. Two sets can only be similar enough if they share an n-gram within their
   first few (the prefix). Each set lives in one piece of the tree: that of its
   most shared prefix n-gram, cut into parts of a bounded size.
2. First, the sets of a piece are compared with each other. Where an n-gram has
   several parts, a few of its sets visit all of them, so that a large group of
   copies becomes one component.
3. Then a set visits the other pieces in which a set of another component shares
   one of its prefix n-grams, so no link is lost. It is sent there once, however
   many sets it meets, and the n-gram's largest component stays at home.
4. In a piece, bitmaps of the n-grams first tell which sets can link at all. The
   others' whole sets are laid out as a tree, which each visitor walks from the
   root: overlap with a shared beginning is counted once, and a branch is left as
   soon as what remains of it cannot reach the needed overlap.
5. Of all links only those that join two components are written, so a piece never
   gives more links than it has sets.

Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import smallest_reachable
from encore.llm.shared import frequency_sketch, may_contain, membership, saved, slots
from encore.llm.wordhash import SPACED_WORDS, Words, blocks, mix

_PIECE = 1 << 18  # n-grams in a piece of the tree, on average; a longer set makes a larger piece
_STEP = 32  # n-grams in a node of the tree
_GUESTS = 4  # sets of a much shared n-gram that visit all of its pieces


def _sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    hashes, at = words.shingles(width)
    cut = np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts):
        if n >= width:
            yield np.unique(hashes[cut[i]:cut[i + 1]])
        elif n:
            own = words.hashes[words.first[i]:words.first[i + 1]]
            yield mix(np.bitwise_xor.reduce(mix(own + np.arange(1, n + 1, dtype=np.uint64)), keepdims=True))
        else:
            yield np.empty(0, np.uint64)


def _ordered(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """N-grams as numbers that sort by rarity (upper 15 bits), then by hash (48 bits)."""
    rarity = np.minimum(np.log2(1 + sketch[slots(hashes)]) * 1024, 32767).astype(np.int64)
    return np.sort((rarity << 48) | (hashes >> np.uint64(16)).astype(np.int64))


def _bitmap(hashes: np.ndarray) -> bytes:
    """A bit per n-gram, in a power of two of bits: two to four times as many as n-grams."""
    bits = np.zeros(max(64, 2 << len(hashes).bit_length()), dtype=bool)
    bits[(hashes >> np.uint64(16)) & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *parts])))


def _documents(docs: DataFrame, width: int, percent: int, sketch: np.ndarray) -> DataFrame:
    """Per document: the size of its set, a digest of it, its prefix and its bitmap."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(1), SPACED_WORDS):
                sizes, digests, prefixes, bitmaps = [], [], [], []
                for found in _sets(words, width):
                    n = len(found)
                    sizes.append(n)
                    digests.append(int(mix(np.add.reduce(mix(found), keepdims=True) + np.uint64(n)).view(np.int64)[0]))
                    prefixes.append(_ordered(found, sketch)[:n - -(-percent * n // 100) + 1 if n else 0])
                    bitmaps.append(_bitmap(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, words.texts), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.int64()), _list_array(prefixes), pa.array(bitmaps, pa.binary())],
                    ["doc_id", "n", "digest", "prefix", "bits"])

    return docs.mapInArrow(task, "doc_id long, n long, digest long, prefix array<long>, bits binary")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one ``unit`` at a time, from batches that are sorted by it."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        units = rows.column("unit").to_numpy()
        cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield rows.slice(start, end - start)
        held = rows.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held


def _flags(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows.column(name).to_numpy(zero_copy_only=False)


def _plausible(rows: DataFrame, percent: int) -> DataFrame:
    """Those of ``rows`` (see :func:`_linked`) that can link with a set of another component, by their bitmaps.

    A bit that only one of two sets has stands for an n-gram that the other lacks.
    A longer bitmap is folded to the shorter one's length.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _units(batches):
            labels, sizes = unit.column("component").to_numpy(), unit.column("n").to_numpy()
            if (labels == labels[0]).all():
                continue
            keep, hosts = np.zeros(len(labels), dtype=bool), np.flatnonzero(_flags(unit, "host"))
            bitmaps = unit.column("bits").to_pylist()
            lengths = np.array([len(bitmaps[i]) for i in hosts], dtype=np.int64)
            tables = [(at, np.frombuffer(b"".join(bitmaps[i] for i in at), np.uint64).reshape(len(at), -1))
                      for at in (hosts[lengths == length] for length in np.unique(lengths))]
            for i in np.flatnonzero(_flags(unit, "visitor")):
                for at, theirs in tables:
                    mine = np.frombuffer(bitmaps[i], np.uint64).reshape(1, -1)
                    width = min(mine.shape[1], theirs.shape[1])
                    mine, theirs = (x if x.shape[1] == width else np.bitwise_or.reduce(x.reshape(len(x), -1, width), axis=1)
                                    for x in (mine, theirs))
                    need = -(-percent * (sizes[i] + sizes[at]) // (100 + percent))
                    fits = ((sizes[i] - np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64) >= need)
                            & (sizes[at] - np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64) >= need)
                            & (labels[at] != labels[i]))
                    if fits.any():
                        keep[i] = keep[at[fits]] = True
            if keep.any():
                yield unit.select(["unit", "node", "host", "visitor", "component"]).filter(pa.array(keep))

    return (rows.select("unit", "node", "host", "visitor", "component", "n", "bits")
            .repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(task, "unit long, node long, host boolean, visitor boolean, component long"))


class PrefixTree:
    """Sets as paths of sorted numbers, ``_STEP`` numbers to a node; sets that begin alike share nodes.

    ``paths`` come in lexicographic order and hold whole numbers from 0 to ``highest``.
    """

    def __init__(self, paths: list[np.ndarray], highest: int):
        self.sizes = np.array([len(p) for p in paths], dtype=np.int64)
        self.marked = np.zeros(highest + 2, dtype=bool)  # the last place stands for the end of a path
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # per level: the node of each path, the numbers of each node
        above = np.zeros(len(paths), dtype=np.int64)
        for depth in range(0, int(self.sizes.max(initial=0)), _STEP):
            here = np.flatnonzero(self.sizes > depth)
            numbers = np.full((len(here), _STEP), highest + 1, dtype=np.int64)
            for row, i in enumerate(here):
                part = paths[i][depth:depth + _STEP]
                numbers[row, :len(part)] = part
            new = np.ones(len(here), dtype=bool)
            new[1:] = (numbers[1:] != numbers[:-1]).any(axis=1) | (above[here[1:]] != above[here[:-1]])
            above = np.full(len(paths), -1, dtype=np.int64)
            above[here] = np.cumsum(new) - 1
            self.levels.append((above, numbers[new]))

    def similar(self, path: np.ndarray, among: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets ``among`` (ascending places) are at least ``percent`` % similar to ``path``."""
        self.marked[path] = True
        found, shared = [np.empty(0, np.int64)], np.zeros(len(among), dtype=np.int64)
        for level, (nodes, numbers) in enumerate(self.levels):
            at = nodes[among]
            first = np.flatnonzero(np.diff(at, prepend=-1))
            counts = np.count_nonzero(self.marked[numbers[at[first]]], axis=1)
            shared = shared + np.repeat(counts, np.diff(first, append=len(at)))
            left = np.maximum(self.sizes[among] - (level + 1) * _STEP, 0)
            reach = (100 + percent) * (shared + left) >= percent * (len(path) + self.sizes[among])
            found.append(among[reach & (left == 0)])
            among, shared = among[reach & (left > 0)], shared[reach & (left > 0)]
            if not len(among):
                break
        self.marked[path] = False
        return np.concatenate(found)


def _ordered_sets(docs: DataFrame, ids: DataFrame, width: int, sketch: np.ndarray) -> DataFrame:
    """(node, path): the whole ordered sets of the documents named in ``ids`` (node), and of a few others.

    A row that repeats within a task's input gives its set once.
    """
    wanted = membership(ids, "node")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keep = may_contain(wanted, batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            batch = batch.filter(pa.array(keep))
            for words in blocks(batch.column(1), SPACED_WORDS):
                nodes, paths = [], []
                for node, found in zip(batch.column(0).slice(words.row, words.texts).to_pylist(), _sets(words, width)):
                    row = node, len(found), int(np.add.reduce(mix(found)))
                    if row not in seen:
                        seen.add(row)
                        nodes.append(node)
                        paths.append(_ordered(found, sketch))
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), _list_array(paths)], ["node", "path"])

    return docs.mapInArrow(task, "node long, path array<long>")


def _linked(rows: DataFrame, paths: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of each unit as far as the similarity of its sets does.

    ``rows`` (unit, node, host, visitor, component) name the sets that meet: each
    visitor of a unit is compared with its hosts of other components.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _units(batches):
            ids, labels = unit.column("node").to_numpy(), unit.column("component").to_numpy().copy()
            column = unit.column("path")
            codes = np.unique(column.flatten().to_numpy(), return_inverse=True)[1]
            paths = np.split(codes, np.cumsum(column.value_lengths().to_numpy())[:-1])
            hosts = np.flatnonzero(_flags(unit, "host"))
            tree = PrefixTree([paths[i] for i in hosts], int(codes.max(initial=0)))
            left, right = [], []
            for i in np.flatnonzero(_flags(unit, "visitor")):
                strangers = np.flatnonzero(labels[hosts] != labels[i])
                if not len(strangers):
                    continue
                partners = hosts[tree.similar(paths[i], strangers, percent)]
                joined, one_each = np.unique(labels[partners], return_index=True)
                left += [ids[i]] * len(joined)
                right += ids[partners[one_each]].tolist()
                labels[np.isin(labels, joined)] = labels[i]
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return (rows.join(paths, "node").select("unit", "node", "host", "visitor", "component", "path")
            .repartition("unit").sortWithinPartitions("unit", "path").mapInArrow(task, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams are at least ``percent`` % similar (Jaccard).

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id that links lead to, itself included.
    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of
    fewer than ``width`` words is one n-gram. NULL, empty and blank texts have
    an empty set and link with nothing. Rows that share an id count as one
    document; a row without an id takes its component from equal sets alone.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketch = frequency_sketch(docs, "text", SPACED_WORDS, [width])
    sized = saved(_documents(docs, width, percent, sketch), "sets")

    # Equal sets become one node, named by its smallest id; rows without an id name none.
    nodes = saved(sized.where("n > 0").groupBy("digest", "n")
                  .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "prefix", "bits"))).alias("first"))
                  .select("digest", "n", F.col("first.doc_id").alias("node"), "first.prefix", "first.bits"),
                  "nodes")
    bitmaps = nodes.where("node IS NOT NULL").select("node", "n", "bits")
    prefixes = nodes.where("node IS NOT NULL").select("node", "n", F.posexplode("prefix").alias("at", "token"))
    shared = prefixes.groupBy("token").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("grams")).where("sets > 1")
    branches = saved(prefixes.join(shared, "token"), "branches")

    # The piece of a set: its most shared prefix n-gram, which copies of one text have in common.
    piece = F.xxhash64("token", "part")
    parts = F.ceil(F.col("grams") / _PIECE)
    homes = saved(branches.groupBy("node").agg(F.max(F.struct("sets", "token", "grams")).alias("home")).select("node", "home.*")
                  .withColumn("part", F.pmod(F.xxhash64("node"), parts)).select("node", piece.alias("piece")), "homes")

    def links(rows: DataFrame) -> DataFrame:
        """Whole sets are far larger than all else here, so only those that bitmaps let through are fetched."""
        able = saved(_plausible(rows.join(bitmaps, "node"), percent), "able")
        return saved(_linked(able, _ordered_sets(docs, able, width, sketch), percent), "linked")

    def meeting(rows: DataFrame, host: bool, visitor: bool) -> DataFrame:
        return rows.select("unit", "node", F.lit(host).alias("host"), F.lit(visitor).alias("visitor"), "component")

    large = branches.where(F.col("grams") > _PIECE)
    guests = (large.groupBy("token", "grams")
              .agg(*(F.min(F.struct(F.xxhash64("node", F.lit(i)), "node")).alias(f"g{i}") for i in range(_GUESTS)))
              .select("token", F.explode(F.array(*(f"g{i}.node" for i in range(_GUESTS)))).alias("node"),
                      F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
              .select("node", piece.alias("unit"), F.col("node").alias("component")).distinct())
    near = links(meeting(homes.select("node", F.col("piece").alias("unit"), F.col("node").alias("component")), True, True)
                 .union(meeting(guests, False, True)))
    found = smallest_reachable(near)

    # What is left: sets below one n-gram but in different components. Those of the n-gram's largest
    # component need not leave their pieces, because the others come to them.
    placed = homes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    below = saved(branches.join(placed, "node").selectExpr("token", "node", "n", "n - at AS rest", "piece", "component"), "below")
    largest = (below.groupBy("token", "component").agg(F.count(F.lit(1)).alias("sets"))
               .groupBy("token").agg(F.max_by("component", F.struct("sets", "component")).alias("main"),
                                     F.count(F.lit(1)).alias("components")).where("components > 1").drop("components"))
    mixed = saved(below.join(largest, "token"), "mixed")
    there = mixed.groupBy("token", "piece").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest"), F.min("n").alias("least_n"),
        F.max("n").alias("most_n"), F.max("rest").alias("most_rest"))
    visits = saved(
        mixed.where("component <> main").withColumnRenamed("piece", "own").join(there, "token")
        .where("piece <> own AND (lowest <> component OR highest <> component)")
        .where(f"100 * most_n >= {percent} * n AND 100 * n >= {percent} * least_n AND "
               f"{100 + percent} * least(most_rest, rest) >= {percent} * (least_n + n)")
        .select("node", "n", "piece", "component").distinct(), "visits")
    crowds = visits.groupBy("piece").agg(F.ceil(F.sum("n") / _PIECE).alias("crowds"))
    unit = F.xxhash64("piece", "crowd").alias("unit")
    more = links(
        meeting(visits.join(crowds, "piece").withColumn("crowd", F.pmod(F.xxhash64("node"), "crowds"))
                .select(unit, "node", "component"), False, True)
        .union(meeting(placed.join(crowds, "piece")
                       .withColumn("crowd", F.explode(F.sequence(F.lit(0).cast("long"), F.col("crowds") - 1)))
                       .select(unit, "node", "component"), True, False)))
    found = smallest_reachable(found.selectExpr("node AS a", "component AS b").union(more))

    return (sized.join(nodes.select("digest", "n", "node"), ["digest", "n"], "left")
            .join(found, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id")))


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of near-identical documents: sets of four-word n-grams that agree in 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
