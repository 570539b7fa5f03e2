"""Listener behaviour models with Spark ML: segments, churn, upgrades, recommendations.

All features are per-user aggregates computed in one grouped pass over the
log (conditional counts, no pivot), so the feature table has one row per
user and model fitting runs on Spark ML's distributed estimators. Users are
split into training and held-out sets by a hash of the user id, which is
stable across runs and partitionings; held-out area under the ROC curve is
returned with every classifier's scores so its quality is visible.

Recommendations are item-neighbour scores: a song's neighbours are the songs
most often played in the same sessions (ties kept), and a user's candidate
songs are the neighbours of what they played, weighted by how often they
played it and how strongly the songs co-occur, with songs they already
played removed. Scoring never pairs every user with every song.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import CANCEL_PAGE, PLAY_PAGE, has_user, user_id_int
from encore.functions.timeparts import MS_PER_DAY, from_epoch_ms
from encore.operators.ranking import top_k_with_ties
from encore.operators.skew import salted_join
from encore.plans.reports import co_played_from_fact
from encore.plans.star import build_songplays_unkeyed
from encore.session import work_root
from encore.sources.tables import listen_events

# Pages of the app whose visit counts describe behaviour (the cancellation pages
# themselves are left out so the churn label does not leak into the features).
BEHAVIOUR_PAGES = ("Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
                   "Home", "Settings", "Help", "Error", "Logout", "Upgrade", "Downgrade")
SEGMENTS = 5
HOLD_OUT_BUCKETS = 5     # one bucket of five is held out
SEED = 7


def _name(page: str) -> str:
    return "page_" + page.lower().replace(" ", "_")


FEATURES = ("plays", "sessions", "active_days", "listen_hours", "paid_share", "night_share",
            "plays_per_session", *(_name(p) for p in BEHAVIOUR_PAGES))


def user_features(rows: DataFrame) -> DataFrame:
    """One row per user id: volume, level, time-of-day and page-mix features."""
    with_user = rows.where(has_user("userid")).select(
        user_id_int("userid").alias("user_id"), "ts", "page", "level", "sessionid", "length")
    hour = F.hour(from_epoch_ms("ts"))
    play = F.col("page") == PLAY_PAGE
    aggs = [
        F.count(F.when(play, 1)).alias("plays"),
        F.count_distinct("sessionid").alias("sessions"),
        F.count_distinct(F.floor(F.col("ts") / MS_PER_DAY)).alias("active_days"),
        (F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)) / 3600.0).alias("listen_hours"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.avg(F.when(play, (hour < 6).cast("double"))).alias("night_share"),
        *[F.count(F.when(F.col("page") == p, 1)).alias(_name(p)) for p in BEHAVIOUR_PAGES],
    ]
    feats = with_user.groupBy("user_id").agg(*aggs)
    return feats.withColumn("plays_per_session", F.col("plays") / F.col("sessions")).fillna(0.0)


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep")


def _held_out(df: DataFrame) -> DataFrame:
    return df.withColumn("held_out", F.pmod(F.xxhash64("user_id"), F.lit(HOLD_OUT_BUCKETS)) == 0)


def _fit_scores(labelled: DataFrame, to_score: DataFrame | None) -> tuple[DataFrame, float | None]:
    """Fit scaled logistic regression on the training users; scores and held-out AUC.

    The labelled feature table (one row per user) is checkpointed once, so
    the fitting passes and the scoring read it instead of the log.
    """
    work_root(labelled.sparkSession)
    labelled = labelled.checkpoint()
    to_score = labelled if to_score is None else to_score
    split = _held_out(labelled)
    train = split.where(~F.col("held_out"))
    model = Pipeline(stages=[
        _assembler(), StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                           maxIter=50, weightCol="weight"),
    ])
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1, F.lit(1.0 - positives)).otherwise(F.lit(positives))
    fitted = model.fit(train.withColumn("weight", weight if 0 < positives < 1 else F.lit(1.0)))
    test = fitted.transform(split.where(F.col("held_out")))
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(test)
    scored = fitted.transform(to_score).select(
        "user_id", "label", vector_to_array("probability")[1].alias("score"))
    return scored, auc


def _with_auc(scores: DataFrame, auc: float | None) -> DataFrame:
    return scores.withColumn("held_out_auc", F.lit(auc).cast("double"))


# ---------------------------------------------------------------- segments


def listener_segments_of(events: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Users clustered by scaled behaviour features with k-means."""
    work_root(events.sparkSession)
    feats = user_features(events).checkpoint()
    model = Pipeline(stages=[
        _assembler(), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("segment").cast("int"), "plays", "sessions", "paid_share",
        "night_share", "listen_hours")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into behaviour segments (k-means over volume, level, time of day, page mix)."""
    return listener_segments_of(listen_events(spark, data_dir))


# ---------------------------------------------------------------- churn


def churn_scores(events: DataFrame) -> DataFrame:
    """Churn probability for every user, learned from who confirmed a cancellation.

    Features use only rows before a churned user's cancellation (all rows
    for the others), so the model sees the behaviour that preceded it.
    """
    rows = events.where(has_user("userid")).withColumn("uid", user_id_int("userid"))
    churned = (rows.where(F.col("page") == CANCEL_PAGE).groupBy("uid")
               .agg(F.min("ts").alias("churned_at")))
    before = (salted_join(rows, churned.withColumnRenamed("uid", "left_user"), ["uid"], ["left_user"])
              .where(F.col("churned_at").isNull() | (F.col("ts") < F.col("churned_at")))
              .where(~F.col("page").isin(CANCEL_PAGE, "Cancel")))
    feats = user_features(before.drop("uid", "left_user", "churned_at"))
    labelled = feats.join(churned.select(F.col("uid").alias("user_id"), F.lit(1.0).alias("label")),
                          "user_id", "left").fillna(0.0, subset=["label"])
    scores, auc = _fit_scores(labelled, None)
    out = scores.select("user_id", (F.col("label") == 1).alias("churned"),
                        F.col("score").alias("churn_probability"))
    return _with_auc(out, auc)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per user from listening and page behaviour, with held-out AUC."""
    return churn_scores(listen_events(spark, data_dir))


# ---------------------------------------------------------------- upgrades


def upgrade_scores(events: DataFrame) -> DataFrame:
    """Upgrade likelihood of every user seen on the free level.

    Label: the user later has a paid row after a free one. Features use the
    user's free-level rows only, up to the first paid row after free.
    """
    rows = events.where(has_user("userid")).withColumn("uid", user_id_int("userid"))
    first_free = rows.where(F.col("level") == "free").groupBy("uid").agg(F.min("ts").alias("free_from"))
    upgraded = (salted_join(rows, first_free.withColumnRenamed("uid", "free_user"), ["uid"], ["free_user"], how="inner")
                .where((F.col("level") == "paid") & (F.col("ts") > F.col("free_from")))
                .groupBy("uid").agg(F.min("ts").alias("upgraded_at")))
    free_rows = (salted_join(rows.where(F.col("level") == "free"), upgraded.withColumnRenamed("uid", "paid_user"),
                             ["uid"], ["paid_user"])
                 .where(F.col("upgraded_at").isNull() | (F.col("ts") < F.col("upgraded_at"))))
    feats = user_features(free_rows.drop("uid", "paid_user", "upgraded_at"))
    labelled = feats.join(upgraded.select(F.col("uid").alias("user_id"), F.lit(1.0).alias("label")),
                          "user_id", "left").fillna(0.0, subset=["label"])
    scores, auc = _fit_scores(labelled, None)
    out = scores.select("user_id", (F.col("label") == 1).alias("upgraded"), "score")
    return _with_auc(out.select("user_id", "upgraded", F.col("score").alias("upgrade_score")), auc)


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade likelihood of users seen on the free level, learned from past upgrades."""
    return upgrade_scores(listen_events(spark, data_dir))


# ---------------------------------------------------------------- recommendations


def recommend_songs(fact: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """Top-k unplayed songs per user from the neighbours of the songs they played.

    score(user, s) = sum over played songs p with neighbour s of
    plays(user, p) * together(p, s). Ties are kept.
    """
    played = (fact.where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays")))
    # A hit's listeners all meet its neighbour list: the join salts hot songs.
    near = neighbours.select(F.col("song_id").alias("near_song"), "other_song_id", "together")
    candidates = (salted_join(played, near, ["song_id"], ["near_song"], how="inner")
                  .groupBy("user_id", F.col("other_song_id").alias("song_id"))
                  .agg(F.sum(F.col("plays") * F.col("together")).cast("double").alias("score")))
    fresh = candidates.join(played.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti")
    return top_k_with_ties(fresh, ["user_id"], "score", k).select(
        "user_id", "song_id", "score", "rank")


def song_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top unplayed songs per user from the session co-play neighbours of what they played."""
    # The fact feeds both the co-play neighbours and the users' plays: build it once.
    work_root(spark)
    fact = build_songplays_unkeyed(spark, data_dir).select(
        "session_id", "user_id", "song_id").checkpoint()
    neighbours = co_played_from_fact(fact, k=20).select("song_id", "other_song_id", "together")
    return recommend_songs(fact, neighbours, k)
