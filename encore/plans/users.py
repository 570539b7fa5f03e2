"""User histories: level versions, upgrades, churn, streaks and gap-based sessions.

Per-user ordered scans use the bucketed helpers in :mod:`encore.operators.ordered`
(bucket = UTC day), so a shared account with a large share of the log is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import CANCEL_PAGE, PLAY_PAGE, has_user, user_id_int
from encore.functions.timeparts import MS_PER_DAY, utc_date
from encore.operators.ordered import ffill_within, lag_within, position_within
from encore.operators.skew import salted_join
from encore.session import work_root
from encore.sources.tables import listen_events

DEFAULT_GAP_MS = 1_800_000
_UID = "CAST(NULLIF(userid, '') AS INTEGER)"


def _user_rows(events: DataFrame) -> DataFrame:
    return (events.where(has_user("userid"))
            .withColumn("uid", user_id_int("userid"))
            .withColumn("_day", F.floor(F.col("ts") / MS_PER_DAY)))


# ---------------------------------------------------------------- level history

LEVEL_HISTORY_SQL = f"""
WITH r AS (SELECT {_UID} AS uid, ts, level, firstname, lastname, gender
           FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL),
o AS (SELECT *, lag(level) OVER (PARTITION BY uid ORDER BY ts NULLS FIRST, level NULLS FIRST,
        firstname NULLS FIRST, lastname NULLS FIRST, gender NULLS FIRST) AS prev FROM r),
v AS (SELECT uid, level, ts AS valid_from, firstname, lastname, gender
      FROM o WHERE prev IS NULL OR prev <> level)
SELECT uid AS user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY uid ORDER BY valid_from, level) AS valid_to,
       lead(valid_from) OVER (PARTITION BY uid ORDER BY valid_from, level) IS NULL AS is_current,
       firstname AS first_name, lastname AS last_name, gender
FROM v
"""

_VERSION_ORDER = ["ts", "level", "firstname", "lastname", "gender"]


def level_versions(events: DataFrame) -> DataFrame:
    """Validity intervals of each user's level: a new version wherever the level changes."""
    rows = _user_rows(events).select("uid", "_day", *_VERSION_ORDER)
    with_prev = lag_within(rows, ["uid"], _VERSION_ORDER, ["level"], "_day")
    starts = with_prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    # Versions are level changes, far fewer than rows, so one window per user is small.
    w = Window.partitionBy("uid").orderBy("ts", "level")
    nxt = F.lead("ts").over(w)
    return starts.select(
        F.col("uid").alias("user_id"), "level", F.col("ts").alias("valid_from"),
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender")


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's level as validity intervals: a slowly changing users dimension."""
    return level_versions(listen_events(spark, data_dir))


UPGRADES_SQL = f"""
WITH h AS ({LEVEL_HISTORY_SQL}),
p AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS prev FROM h),
u AS (SELECT user_id, min(valid_from) AS upgraded_at FROM p
      WHERE level = 'paid' AND prev = 'free' GROUP BY user_id),
r AS (SELECT {_UID} AS uid, ts, page FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL)
SELECT u.user_id, u.upgraded_at,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < u.upgraded_at) AS plays_before,
       CAST(floor((u.upgraded_at - min(r.ts)) / 86400000) AS INTEGER) AS days_free
FROM u JOIN r ON r.uid = u.user_id GROUP BY u.user_id, u.upgraded_at
"""


def free_to_paid_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """First free-to-paid move per user, plays before it and whole days since first seen."""
    events = listen_events(spark, data_dir)
    versions = level_versions(events)
    w = Window.partitionBy("user_id").orderBy("valid_from", "level")
    upgrades = (versions.withColumn("prev", F.lag("level").over(w))
                .where((F.col("level") == "paid") & (F.col("prev") == "free"))
                .groupBy("user_id").agg(F.min("valid_from").alias("upgraded_at")))
    rows = _user_rows(events).select(F.col("uid").alias("user_id"), "ts", "page")
    joined = salted_join(rows, upgrades.withColumnRenamed("user_id", "upgraded_user"), ["user_id"],
                         ["upgraded_user"], how="inner")
    return joined.groupBy("user_id", "upgraded_at").agg(
        F.sum(F.when((F.col("page") == PLAY_PAGE) & (F.col("ts") < F.col("upgraded_at")), 1)
              .otherwise(0)).cast("bigint").alias("plays_before"),
        F.floor((F.col("upgraded_at") - F.min("ts")) / MS_PER_DAY).cast("int").alias("days_free"))


CHURNED_SQL = f"""
WITH r AS (SELECT {_UID} AS uid, ts, level, page, sessionid FROM listen_events
           WHERE NULLIF(userid, '') IS NOT NULL),
c AS (SELECT uid, min(ts) AS churned_at FROM r WHERE page = 'Cancel Confirmed' GROUP BY uid),
l AS (SELECT c.uid, min(r.level) AS level FROM c JOIN r ON r.uid = c.uid AND r.ts = c.churned_at
      AND r.page = 'Cancel Confirmed' GROUP BY c.uid)
SELECT c.uid AS user_id, c.churned_at, l.level,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.churned_at) AS plays,
       count(DISTINCT r.sessionid) FILTER (WHERE r.ts < c.churned_at) AS sessions,
       count(DISTINCT CAST(epoch_ms(r.ts) AS DATE)) FILTER (WHERE r.ts < c.churned_at) AS active_days
FROM c JOIN l USING (uid) JOIN r ON r.uid = c.uid GROUP BY c.uid, c.churned_at, l.level
"""


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who confirmed a cancellation, with their activity before it."""
    rows = _user_rows(listen_events(spark, data_dir))
    churn = (rows.where(F.col("page") == CANCEL_PAGE).groupBy("uid")
             .agg(F.min(F.struct("ts", "level")).alias("c"))
             .select("uid", F.col("c.ts").alias("churned_at"), F.col("c.level").alias("level")))
    left_at = churn.select(F.col("uid").alias("left_user"), "churned_at")
    before = (salted_join(rows, left_at, ["uid"], ["left_user"], how="inner").where(F.col("ts") < F.col("churned_at"))
              .select("uid", "sessionid", utc_date("ts").alias("day"),
                      (F.col("page") == PLAY_PAGE).cast("int").alias("play")))
    activity = before.groupBy("uid").agg(
        F.sum("play").cast("bigint").alias("plays"),
        F.count_distinct("sessionid").alias("sessions"),
        F.count_distinct("day").alias("active_days"))
    return churn.join(activity, "uid", "left").select(
        F.col("uid").alias("user_id"), "churned_at", "level",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"))


STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT {_UID} AS uid, CAST(epoch_ms(ts) AS DATE) AS day FROM listen_events
           WHERE page = 'NextSong' AND NULLIF(userid, '') IS NOT NULL),
g AS (SELECT uid, day, day - CAST(row_number() OVER (PARTITION BY uid ORDER BY day) AS INTEGER) AS grp
      FROM d),
s AS (SELECT uid, min(day) AS start, count(*) AS len FROM g GROUP BY uid, grp),
m AS (SELECT *, max(len) OVER (PARTITION BY uid) AS longest FROM s)
SELECT uid AS user_id, count(*) AS streaks, CAST(max(len) AS INTEGER) AS longest,
       min(start) FILTER (WHERE len = longest) AS longest_start, CAST(sum(len) AS BIGINT) AS play_days
FROM m GROUP BY uid
"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive UTC days with a play, per user, and the longest run."""
    plays = _user_rows(listen_events(spark, data_dir)).where(F.col("page") == PLAY_PAGE)
    days = plays.select("uid", utc_date("ts").alias("day")).distinct()
    # A user's play days are bounded by the calendar span, not by the user's row count.
    w = Window.partitionBy("uid").orderBy("day")
    runs = (days.withColumn("grp", F.date_sub("day", F.row_number().over(w)))
            .groupBy("uid", "grp").agg(F.min("day").alias("start"), F.count(F.lit(1)).alias("len")))
    return runs.groupBy(F.col("uid").alias("user_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("streaks"),
        F.max("len").cast("int").alias("longest"),
        F.max(F.struct("len", F.negative(F.datediff("start", F.lit("1970-01-01"))).alias("neg"),
                       "start")).getField("start").alias("longest_start"),
        F.sum("len").cast("bigint").alias("play_days"))


SESSIONIZE_SQL = f"""
WITH r AS (SELECT DISTINCT {_UID} AS uid, ts FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL),
f AS (SELECT uid, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > {{gap}} THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY uid ORDER BY ts)),
n AS (SELECT uid, ts, sum(st) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no
      FROM f),
s AS (SELECT uid, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS "rows"
      FROM n GROUP BY 1, 2),
l AS (SELECT n.uid, n.session_no, count(DISTINCT e.sessionid) AS logged_sessions
      FROM n JOIN (SELECT {_UID} AS uid, ts, sessionid FROM listen_events
                   WHERE NULLIF(userid, '') IS NOT NULL) e ON n.uid = e.uid AND n.ts = e.ts
      GROUP BY 1, 2)
SELECT s.uid AS user_id, CAST(s.session_no AS INTEGER) AS session_no, start_ts, end_ts, "rows",
       logged_sessions
FROM s JOIN l USING (uid, session_no)
""".format(gap=DEFAULT_GAP_MS)


def gap_sessions(points: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions from distinct (uid, ts) points: a new one after more than ``gap_ms`` of silence.

    Returns one row per point with its session's start time in ``session_start``.
    """
    # Each ordered helper reads its input twice; checkpointing the stages in
    # the shared checkpoint folder keeps the log from being re-read at every level.
    work_root(points.sparkSession)
    pts = (points.select("uid", "ts").distinct()
           .withColumn("_day", F.floor(F.col("ts") / MS_PER_DAY)).checkpoint())
    with_prev = lag_within(pts, ["uid"], ["ts"], ["ts"], "_day")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms),
                         F.col("ts"))).checkpoint()
    return ffill_within(starts, ["uid"], ["ts"], "_start", "_day", "session_start").select(
        "uid", "ts", "session_start")


def session_table(assigned: DataFrame) -> DataFrame:
    """(user_id, session_no, start_ts, end_ts, rows) from points with their session start."""
    per = assigned.groupBy("uid", "session_start").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    numbered = position_within(per.withColumn("_day", F.floor(F.col("start_ts") / MS_PER_DAY)),
                               ["uid"], ["start_ts"], "_day", "session_no")
    return numbered.select(F.col("uid").alias("user_id"), F.col("session_no").cast("int"),
                           "start_ts", "end_ts", "rows", "session_start")


def sessionize_by_gap(spark: SparkSession, data_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions rebuilt from activity gaps, compared with the logged session ids."""
    rows = _user_rows(listen_events(spark, data_dir)).select("uid", "ts", "sessionid")
    assigned = gap_sessions(rows, gap_ms).checkpoint()
    table = session_table(assigned)
    logged = (rows.join(assigned, ["uid", "ts"])
              .groupBy("uid", "session_start", "sessionid").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("uid", "session_start")
              .agg(F.count(F.lit(1)).cast("bigint").alias("logged_sessions")))
    return (table.join(logged, (table["user_id"] == logged["uid"])
                       & (table["session_start"] == logged["session_start"]))
            .select("user_id", "session_no", "start_ts", "end_ts", "rows", "logged_sessions"))


# ---------------------------------------------------------------- latest user row

LATEST_USERS_SQL = f"""
SELECT user_id, first_name, last_name, gender, level, last_seen FROM (
  SELECT {_UID} AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
         ts AS last_seen,
         row_number() OVER (PARTITION BY {_UID} ORDER BY ts DESC, level DESC NULLS LAST,
             firstname DESC NULLS LAST, lastname DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL) WHERE rn = 1
"""

LATEST_USERS_COLUMNS = "user_id int, first_name string, last_name string, gender string, " \
                       "level string, last_seen bigint"


def user_snapshots(events: DataFrame) -> DataFrame:
    """Log rows with a user id in the shape of the latest-users table."""
    return events.where(has_user("userid")).select(
        user_id_int("userid").alias("user_id"), F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"), "gender", "level", F.col("ts").alias("last_seen"))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per user id: the greatest (last_seen, level, first, last, gender), NULLs lowest.

    The winner of a union is the winner of winners, so merging any split of
    the log in any order gives the same table, and re-merging changes nothing.
    """
    both = current.unionByName(batch)
    best = both.groupBy("user_id").agg(
        F.max(F.struct("last_seen", "level", "first_name", "last_name", "gender")).alias("w"))
    return best.select("user_id", "w.first_name", "w.last_name", "w.gender", "w.level",
                       "w.last_seen")


def upsert_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a users table holding one current row per user id."""
    from encore.plans import warehouse
    from encore.session import fresh_namespace

    namespace = fresh_namespace(spark, "latest_users")
    table = f"{namespace}.users_latest"
    warehouse.create_keyed_table(spark, table, LATEST_USERS_COLUMNS)
    warehouse.merge_keyed(spark, table, user_snapshots(listen_events(spark, data_dir)),
                          merge_latest, "user_id")
    return spark.table(table).drop(warehouse.KEY_BUCKET)
