"""Artist-level graph jobs: listener-set similarity and transition PageRank.

Similarity never builds all artist pairs. Each artist's listener set is
summarised by a MinHash signature (one ``min`` aggregate per hash function,
combined map-side), signatures are cut into bands, and only artists sharing
a band value become candidate pairs (locality-sensitive hashing). Candidates
are then scored exactly, by joining their listener sets, so the reported
Jaccard value is the true one and the approximation only affects which
pairs are considered. With 40 bands of 3 hashes a pair at Jaccard 0.6 is
missed with probability below 1e-4.

PageRank runs as a loop of DataFrame joins and aggregations over an edge
table that is aggregated once; each step's ranks are checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor only
recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import MS_PER_DAY
from encore.operators.ordered import lag_within
from encore.operators.skew import salted_join
from encore.plans.star import build_songplays_unkeyed
from encore.session import work_root

BANDS = 40
ROWS_PER_BAND = 3
MIN_LISTENERS = 20
MIN_JACCARD = 0.5
DAMPING = 0.85
MAX_ITERATIONS = 200
TOLERANCE = 1e-10


# ---------------------------------------------------------------- listener similarity


def listener_sets(fact: DataFrame) -> DataFrame:
    """Distinct (artist_id, user_id) over fact rows with an artist."""
    return (fact.where(F.col("artist_id").isNotNull() & F.col("user_id").isNotNull())
            .select("artist_id", "user_id").distinct())


def minhash_signatures(listens: DataFrame, hashes: int) -> DataFrame:
    """(artist_id, listeners, h0 .. h{hashes-1}): the minimum of each seeded hash over listeners."""
    mins = [F.min(F.xxhash64(F.col("user_id"), F.lit(i))).alias(f"h{i}") for i in range(hashes)]
    return listens.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"), *mins)


def candidate_pairs(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Artist pairs (a < b) that agree on every hash of at least one band."""
    keys = [F.struct(F.lit(b).alias("band"),
                     F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"))
            for b in range(bands)]
    banded = signatures.select("artist_id", F.explode(F.array(*keys)).alias("bk")).select(
        "artist_id", "bk.band", "bk.key")
    left, right = banded.alias("l"), banded.alias("r")
    pairs = left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.key") == F.col("r.key"))
                      & (F.col("l.artist_id") < F.col("r.artist_id")))
    return pairs.select(F.col("l.artist_id").alias("artist_a"),
                        F.col("r.artist_id").alias("artist_b")).distinct()


def exact_jaccard(pairs: DataFrame, listens: DataFrame, sizes: DataFrame) -> DataFrame:
    """|A and B| / |A or B| for the given pairs only, from their listener sets."""
    a = listens.select(F.col("artist_id").alias("listened"), "user_id")
    b = listens.select(F.col("artist_id").alias("artist_b"), "user_id")
    # A popular artist has many listeners: its listener rows are salted and its
    # (few) candidate pairs copied, so one artist does not make one task.
    expanded = salted_join(a, pairs, ["listened"], ["artist_a"], how="inner")
    shared = (expanded.join(b, ["artist_b", "user_id"])
              .groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("both")))
    size_a = sizes.select(F.col("artist_id").alias("artist_a"), F.col("listeners").alias("na"))
    size_b = sizes.select(F.col("artist_id").alias("artist_b"), F.col("listeners").alias("nb"))
    scored = shared.join(size_a, "artist_a").join(size_b, "artist_b")
    return scored.select(
        "artist_a", "artist_b",
        (F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))).alias("jaccard_est"))


def similar_artists(fact: DataFrame, min_listeners: int = MIN_LISTENERS,
                    min_jaccard: float = MIN_JACCARD, bands: int = BANDS,
                    rows: int = ROWS_PER_BAND) -> DataFrame:
    """Artist pairs with at least ``min_listeners`` listeners each and Jaccard >= ``min_jaccard``."""
    # Listener pairs feed the signatures and both sides of the exact scoring:
    # written once to the shared checkpoint folder, so the fact is built once.
    work_root(fact.sparkSession)
    listens = listener_sets(fact).checkpoint()
    signatures = minhash_signatures(listens, bands * rows).where(
        F.col("listeners") >= min_listeners)
    pairs = candidate_pairs(signatures, bands, rows)
    scored = exact_jaccard(pairs, listens, signatures.select("artist_id", "listeners"))
    return scored.where(F.col("jaccard_est") >= min_jaccard)


def artist_listener_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist pairs whose listener sets overlap strongly (Jaccard), found by MinHash banding."""
    return similar_artists(build_songplays_unkeyed(spark, data_dir))


# ---------------------------------------------------------------- transition PageRank


def transition_edges(fact: DataFrame) -> DataFrame:
    """(src, dst, w): how often artist src is directly followed by a different artist dst.

    Rows are ordered within (session_id, user_id) by start_time, then
    artist_id. The ordered scan runs per (session, user, day) with the day
    edges repaired afterwards, so one long shared-account session is not
    one task.
    """
    rows = fact.select("session_id", "user_id", "start_time", "artist_id").withColumn(
        "_day", F.floor(F.col("start_time") / MS_PER_DAY))
    with_prev = lag_within(rows, ["session_id", "user_id"], ["start_time", "artist_id"],
                           ["artist_id"], "_day")
    steps = with_prev.where(F.col("prev_artist_id").isNotNull() & F.col("artist_id").isNotNull()
                            & (F.col("prev_artist_id") != F.col("artist_id")))
    return (steps.groupBy(F.col("prev_artist_id").alias("src"), F.col("artist_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             max_iterations: int = MAX_ITERATIONS, tolerance: float = TOLERANCE) -> DataFrame:
    """Stationary ranks of a weighted directed graph (node column ``id``; edges src, dst, w).

    Each node passes ``damping`` of its rank to its successors in proportion
    to edge weight; nodes without successors spread theirs evenly; the rest,
    1 - damping, is spread evenly. Stops when the L1 change falls below
    ``tolerance`` or after ``max_iterations``.
    """
    spark = nodes.sparkSession
    work_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out"))
    share = (edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .checkpoint())
    has_out = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "id", "left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("rank"))
             .checkpoint())
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        base = (1.0 - damping) / n + damping * dangling / n
        inflow = (share.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("p") * F.col("rank")).alias("inflow")))
        # Ranks feed two branches of the next step, so each step is checkpointed:
        # the plan stays one step long instead of doubling per step.
        updated = (ranks.join(inflow, "id", "left")
                   .select("id", "has_out", "rank",
                           (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                           .alias("next"))
                   .checkpoint())
        # One pass gives both the change and the next step's dangling mass.
        stats = updated.agg(
            F.sum(F.abs(F.col("next") - F.col("rank"))).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("next"))).alias("dangling")).first()
        ranks = updated.select("id", "has_out", F.col("next").alias("rank"))
        dangling = stats["dangling"] or 0.0
        if (stats["change"] or 0.0) < tolerance:
            break
    return ranks.select("id", "rank")


def artist_ranks(fact: DataFrame) -> DataFrame:
    # The fact join is the costly input and both the nodes and the edges read it,
    # so its four graph columns are written once to the shared checkpoint folder.
    work_root(fact.sparkSession)
    plays = fact.select("session_id", "user_id", "start_time", "artist_id").checkpoint()
    nodes = plays.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id")).distinct()
    ranked = pagerank(nodes, transition_edges(plays))
    return ranked.select(F.col("id").alias("artist_id"), "rank")


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists over direct artist-to-artist transitions within sessions."""
    return artist_ranks(build_songplays_unkeyed(spark, data_dir))
