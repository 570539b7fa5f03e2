"""Analytic reports over the log, the catalog and the fact.

Aggregates are written so that partial aggregation shrinks the data before
each shuffle: distinct counts go through a (group, member) pre-grouping, and
joins with the catalog use pre-counted (title, duration) keys instead of
individual plays, so a hit song's plays collapse to one row before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import PLAY_PAGE, fold_key, has_user, platform, state_codes, user_id_int
from encore.functions.timeparts import from_epoch_ms, hour_start, iso_year, monday_of_week, utc_date
from encore.operators import star
from encore.operators.ranking import top_k_with_ties
from encore.sources.tables import (listen_events, song_catalog, songplay_history,
                                   staged_event_tables)

_UID = "CAST(NULLIF(userid, '') AS INTEGER)"
_DAY = "CAST(epoch_ms(ts) AS DATE)"


def _exact(seconds):
    """Seconds as an exact decimal, so sums do not depend on the order rows arrive in."""
    return seconds.cast("decimal(20,10)")


def _plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == PLAY_PAGE)


def _with_user(events: DataFrame) -> DataFrame:
    return events.where(has_user("userid")).withColumn("uid", user_id_int("userid"))


# ---------------------------------------------------------------- log activity

PAGE_COUNTS_SQL = f"""
SELECT {_DAY} AS day, page, auth, count(*) AS "rows", count(DISTINCT {_UID}) AS users
FROM listen_events GROUP BY 1, 2, 3
"""


def page_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC day, page and authentication state, with distinct users."""
    e = listen_events(spark, data_dir).select(
        utc_date("ts").alias("day"), "page", "auth", user_id_int("userid").alias("uid"))
    members = e.groupBy("day", "page", "auth", "uid").agg(F.count(F.lit(1)).alias("n"))
    return members.groupBy("day", "page", "auth").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("uid").cast("bigint").alias("users"))


ERROR_RATE_SQL = """
SELECT ts - (ts % 3600000) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM listen_events GROUP BY 1
"""


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests with an error status (400 and above) per UTC hour."""
    e = listen_events(spark, data_dir)
    return e.groupBy(hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("status") >= 400, 1).otherwise(0)).cast("bigint").alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("requests"))


PLATFORMS_SQL = f"""
SELECT CASE WHEN useragent IS NULL THEN NULL
            WHEN contains(useragent, 'iPhone') OR contains(useragent, 'iPad') THEN 'iOS'
            WHEN contains(useragent, 'Android') THEN 'Android'
            WHEN contains(useragent, 'Windows') THEN 'Windows'
            WHEN contains(useragent, 'Macintosh') THEN 'Mac'
            WHEN contains(useragent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform,
       count(DISTINCT {_UID}) AS users, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL GROUP BY 1
"""


def user_agent_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and plays per client platform read from the user agent."""
    e = _with_user(listen_events(spark, data_dir)).select(
        platform(F.col("useragent")).alias("platform"), "uid",
        (F.col("page") == PLAY_PAGE).cast("int").alias("play"))
    members = e.groupBy("platform", "uid").agg(F.sum("play").alias("plays"))
    return members.groupBy("platform").agg(
        F.count("uid").cast("bigint").alias("users"), F.sum("plays").cast("bigint").alias("plays"))


PLAYS_BY_STATE_SQL = f"""
WITH p AS (SELECT {_UID} AS uid,
                  list_distinct(string_split(trim(regexp_extract(location, ',([^,]*)$', 1)), '-')) AS codes
           FROM listen_events
           WHERE page = 'NextSong' AND location IS NOT NULL AND contains(location, ','))
SELECT code AS state, count(*) AS plays, count(DISTINCT uid) AS listeners
FROM (SELECT uid, unnest(codes) AS code FROM p) WHERE code <> '' GROUP BY 1
"""


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per US state code after the last comma of the location."""
    e = _plays(listen_events(spark, data_dir)).where(
        F.col("location").isNotNull() & F.col("location").contains(","))
    codes = e.select(user_id_int("userid").alias("uid"),
                     F.explode(state_codes(F.col("location"))).alias("state")).where(F.col("state") != "")
    members = codes.groupBy("state", "uid").agg(F.count(F.lit(1)).alias("n"))
    return members.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count("uid").cast("bigint").alias("listeners"))


LEVEL_MIX_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def level_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays made on the paid level per UTC day."""
    p = _plays(listen_events(spark, data_dir))
    return p.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.when(F.col("level") == "paid", 1).otherwise(0)).cast("bigint").alias("paid_plays"),
    ).withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT {_UID}) AS users,
       count(DISTINCT {_UID}) FILTER (WHERE level = 'paid') AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL GROUP BY 1
"""


def daily_activity(lines: DataFrame, uid: str, day: str) -> DataFrame:
    """(day, users, paid_users, plays) from rows carrying a user, a day, level and page."""
    per_user = lines.groupBy(day, uid).agg(
        F.max(F.when(F.col("level") == "paid", 1).otherwise(0)).alias("paid"),
        F.sum(F.when(F.col("page") == PLAY_PAGE, 1).otherwise(0)).alias("plays"))
    return per_user.groupBy(day).agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("paid").cast("bigint").alias("paid_users"),
        F.sum("plays").cast("bigint").alias("plays"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC day, in total and on the paid level, with plays."""
    e = _with_user(listen_events(spark, data_dir)).withColumn("day", utc_date("ts"))
    return daily_activity(e, "uid", "day").select("day", "users", "paid_users", "plays")


PLAYS_BY_HOUR_WEEKDAY_SQL = """
SELECT rpad(upper(dayname(epoch_ms(ts))), 9, ' ') AS weekday, hour(epoch_ms(ts)) AS hour,
       count(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
"""


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per weekday and UTC hour, counted over the time dimension's rows."""
    events, _ = staged_event_tables(spark, data_dir)
    return star.time(events).groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("plays"))


SHARED_SESSIONS_SQL = f"""
SELECT sessionid AS session_id, count(DISTINCT {_UID}) AS users, count(*) AS "rows"
FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT {_UID}) > 1
"""


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids used by more than one user."""
    e = _with_user(listen_events(spark, data_dir))
    members = e.groupBy("sessionid", "uid").agg(F.count(F.lit(1)).alias("n"))
    return (members.groupBy(F.col("sessionid").alias("session_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                 F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("users") > 1))


SESSION_SUMMARY_SQL = f"""
SELECT sessionid AS session_id, {_UID} AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS distinct_songs,
       CAST(COALESCE(sum(CAST(length AS DECIMAL(20,10))) FILTER (WHERE page = 'NextSong'), 0) AS DOUBLE) AS listen_seconds
FROM listen_events GROUP BY 1, 2
"""


def sessions(events: DataFrame) -> DataFrame:
    """One row per (session id, user): span, events, plays, distinct titles, seconds."""
    e = events.withColumn("uid", user_id_int("userid")).withColumn(
        "is_play", F.col("page") == PLAY_PAGE)
    return e.groupBy(F.col("sessionid").alias("session_id"), F.col("uid").alias("user_id")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("is_play").cast("int")).cast("bigint").alias("plays"),
        F.count_distinct(F.when(F.col("is_play"), F.col("song"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(F.col("is_play"), _exact(F.col("length")))), F.lit(0))
        .cast("double").alias("listen_seconds"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (session, user): span, events, plays, distinct titles and listening time."""
    return sessions(listen_events(spark, data_dir))


USER_MONTHLY_SQL = f"""
SELECT {_UID} AS user_id, year(epoch_ms(ts)) AS year, month(epoch_ms(ts)) AS month,
       count(*) AS plays, CAST(COALESCE(sum(CAST(length AS DECIMAL(20,10))), 0) AS DOUBLE) AS seconds, count(DISTINCT song) AS distinct_songs
FROM listen_events WHERE page = 'NextSong' AND NULLIF(userid, '') IS NOT NULL GROUP BY 1, 2, 3
"""


def user_listening_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listening seconds and distinct titles per user and calendar month."""
    p = _with_user(_plays(listen_events(spark, data_dir)))
    t = from_epoch_ms("ts")
    return p.groupBy(F.col("uid").alias("user_id"), F.year(t).alias("year"),
                     F.month(t).alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(_exact(F.col("length"))), F.lit(0)).cast("double").alias("seconds"),
        F.count_distinct("song").alias("distinct_songs"))


RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT {_UID} AS uid, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS wk
           FROM listen_events WHERE NULLIF(userid, '') IS NOT NULL),
     c AS (SELECT uid, min(wk) AS cohort_week FROM a GROUP BY uid),
     s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((a.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, s.cohort_size, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (uid) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, 2, s.cohort_size
"""


def retention_cohorts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of users first seen in a Monday-based week, how many are active each later week."""
    e = _with_user(listen_events(spark, data_dir))
    active = e.select("uid", monday_of_week("ts").alias("wk")).distinct()
    cohort = active.groupBy("uid").agg(F.min("wk").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "uid").withColumn(
        "week_offset", (F.datediff("wk", "cohort_week") / 7).cast("int"))
    counts = joined.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").withColumn(
        "retention", F.col("active_users") / F.col("cohort_size"))


# ---------------------------------------------------------------- catalog

CATALOG_BY_YEAR_SQL = """
WITH c AS (SELECT NULLIF(year, 0) AS year, song_id, artist_id, duration FROM song_catalog),
     a AS (SELECT year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
           FROM c GROUP BY year),
     d AS (SELECT year, CAST(avg(CAST(duration AS DECIMAL(20,10))) AS DOUBLE) AS avg_duration
           FROM (SELECT DISTINCT year, song_id, duration FROM c) GROUP BY year)
SELECT a.year, a.songs, a.artists, d.avg_duration FROM a JOIN d ON a.year IS NOT DISTINCT FROM d.year
"""


def catalog_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size per release year; year 0 (unknown) reported as NULL."""
    c = song_catalog(spark, data_dir).select(
        F.nullif(F.col("year"), F.lit(0)).alias("year"), "song_id", "artist_id", "duration")
    counts = c.groupBy("year").agg(F.count_distinct("song_id").alias("songs"),
                                   F.count_distinct("artist_id").alias("artists"))
    durations = (c.select("year", "song_id", "duration").distinct().groupBy("year")
                 .agg(F.avg(_exact(F.col("duration"))).cast("double").alias("avg_duration")))
    return counts.join(durations, counts["year"].eqNullSafe(durations["year"])).select(
        counts["year"], "songs", "artists", "avg_duration")


GEO_GRID_SQL = """
SELECT CAST(floor(CAST(artist_latitude AS DOUBLE) / 10) * 10 AS INTEGER) AS lat_cell,
       CAST(floor(CAST(artist_longitude AS DOUBLE) / 10) * 10 AS INTEGER) AS lon_cell,
       count(DISTINCT artist_id) AS artists, count(DISTINCT song_id) AS songs
FROM song_catalog WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
GROUP BY 1, 2
"""


def artist_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists and songs per 10-degree latitude/longitude cell."""
    c = song_catalog(spark, data_dir).where(
        F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())
    cell = lambda x: (F.floor(F.col(x).cast("double") / 10) * 10).cast("int")
    return c.groupBy(cell("artist_latitude").alias("lat_cell"),
                     cell("artist_longitude").alias("lon_cell")).agg(
        F.count_distinct("artist_id").alias("artists"), F.count_distinct("song_id").alias("songs"))


CATALOG_DUPLICATES_SQL = """
SELECT song_id, CAST(sum(c) AS BIGINT) AS records, count(*) AS versions
FROM (SELECT *, count(*) AS c FROM song_catalog GROUP BY ALL)
GROUP BY song_id HAVING sum(c) > 1
"""


def catalog_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids held by several catalog records, and how many versions they carry."""
    c = song_catalog(spark, data_dir)
    whole = c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (whole.groupBy("song_id")
            .agg(F.sum("_copies").cast("bigint").alias("records"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("records") > 1))


NAME_VARIANTS_SQL = """
SELECT artist_id, count(DISTINCT artist_name) AS names, count(DISTINCT artist_location) AS locations,
       count(*) AS tuples
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog WHERE artist_id IS NOT NULL)
GROUP BY artist_id HAVING count(*) > 1
"""


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids that appear with several name, location or coordinate spellings."""
    tuples = (song_catalog(spark, data_dir).where(F.col("artist_id").isNotNull())
              .select("artist_id", "artist_name", "artist_location", "artist_latitude",
                      "artist_longitude").distinct())
    return (tuples.groupBy("artist_id")
            .agg(F.count_distinct("artist_name").alias("names"),
                 F.count_distinct("artist_location").alias("locations"),
                 F.count(F.lit(1)).cast("bigint").alias("tuples"))
            .where(F.col("tuples") > 1))


# ---------------------------------------------------------------- matching quality

_TITLED_KEYS_SQL = """
p AS (SELECT song, CAST(length AS DECIMAL(9,5)) AS len, {extra} count(*) AS plays
      FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL),
m AS (SELECT title, CAST(duration AS DECIMAL(9,5)) AS duration, count(*) AS matches
      FROM song_catalog GROUP BY 1, 2)
"""

MATCH_RATE_SQL = "WITH " + _TITLED_KEYS_SQL.format(extra=f"{_DAY} AS day,") + """
SELECT p.day, CAST(sum(p.plays) AS BIGINT) AS plays,
       CAST(COALESCE(sum(p.plays) FILTER (WHERE m.matches >= 1), 0) AS BIGINT) AS matched,
       CAST(COALESCE(sum(p.plays) FILTER (WHERE m.matches >= 2), 0) AS BIGINT) AS multi_matched,
       COALESCE(sum(p.plays) FILTER (WHERE m.matches >= 1), 0) / sum(p.plays) AS match_rate
FROM p LEFT JOIN m ON p.song = m.title AND p.len = m.duration GROUP BY p.day
"""


def _catalog_match_counts(catalog: DataFrame) -> DataFrame:
    return (star.songs(catalog).groupBy("title", "duration")
            .agg(F.count(F.lit(1)).alias("matches")))


def _titled_key_counts(events: DataFrame, *extra) -> DataFrame:
    return (star.titled_plays(events).groupBy("song", "length", *extra)
            .agg(F.count(F.lit(1)).alias("plays")))


def _with_matches(keyed_plays: DataFrame, catalog: DataFrame) -> DataFrame:
    m = _catalog_match_counts(catalog)
    joined = keyed_plays.join(
        m, (keyed_plays["song"] == m["title"]) & (keyed_plays["length"] == m["duration"]), "left")
    return joined.withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of titled plays that the exact title-and-duration rule matched."""
    events, catalog = staged_event_tables(spark, data_dir)
    keyed = _titled_key_counts(events.withColumn("day", utc_date("ts")), "day")
    m = _with_matches(keyed, catalog)
    return m.groupBy("day").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum(F.when(F.col("matches") >= 1, F.col("plays")).otherwise(0)).cast("bigint").alias("matched"),
        F.sum(F.when(F.col("matches") >= 2, F.col("plays")).otherwise(0)).cast("bigint").alias("multi_matched"),
    ).withColumn("match_rate", F.col("matched") / F.col("plays"))


UNMATCHED_TITLES_SQL = "WITH " + _TITLED_KEYS_SQL.format(extra="") + """,
u AS (SELECT p.song, CAST(sum(p.plays) AS BIGINT) AS plays
      FROM p LEFT JOIN m ON p.song = m.title AND p.len = m.duration
      WHERE m.matches IS NULL GROUP BY p.song),
t AS (SELECT DISTINCT lower(trim(title)) AS k FROM song_catalog)
SELECT u.song, u.plays, t.k IS NOT NULL AS title_exists
FROM u LEFT JOIN t ON lower(trim(u.song)) = t.k
"""


def unmatched_play_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of plays that matched no catalog song, and whether a looser title match exists."""
    events, catalog = staged_event_tables(spark, data_dir)
    m = _with_matches(_titled_key_counts(events), catalog)
    unmatched = (m.where(F.col("matches") == 0).groupBy("song")
                 .agg(F.sum("plays").cast("bigint").alias("plays")))
    titles = catalog.select(fold_key(F.col("title")).alias("k")).distinct().withColumn(
        "title_exists", F.lit(True))
    return (unmatched.join(titles, fold_key(unmatched["song"]) == titles["k"], "left")
            .select("song", "plays", F.coalesce("title_exists", F.lit(False)).alias("title_exists")))


TOP_SONGS_SQL_TEMPLATE = "WITH " + _TITLED_KEYS_SQL.format(extra="") + """,
s AS (SELECT DISTINCT title, CAST(duration AS DECIMAL(9,5)) AS duration, song_id FROM song_catalog),
c AS (SELECT s.song_id, CAST(sum(p.plays) AS BIGINT) AS plays
      FROM p JOIN s ON p.song = s.title AND p.len = s.duration GROUP BY s.song_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM c),
t AS (SELECT song_id, min(title) AS title FROM song_catalog GROUP BY song_id)
SELECT r.song_id, t.title, r.plays, r.rank FROM r JOIN t USING (song_id) WHERE r.rank <= {k}
"""


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most played catalog songs, each play counted once per distinct matched song id."""
    events, catalog = staged_event_tables(spark, data_dir)
    keyed = _titled_key_counts(events)
    song_keys = star.songs(catalog).select("title", "duration", "song_id").distinct()
    per_song = (keyed.join(song_keys, (keyed["song"] == song_keys["title"])
                           & (keyed["length"] == song_keys["duration"]))
                .groupBy("song_id").agg(F.sum("plays").cast("bigint").alias("plays")))
    ranked = top_k_with_ties(per_song, [], "plays", k)
    titles = catalog.groupBy("song_id").agg(F.min("title").alias("title"))
    return ranked.join(titles, "song_id").select("song_id", "title", "plays", "rank")


TOP_SONGS_PER_WEEK_SQL_TEMPLATE = """
WITH c AS (SELECT isoyear(epoch_ms(ts)) AS iso_year, weekofyear(epoch_ms(ts)) AS week, song,
                  count(*) AS plays
           FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY iso_year, week ORDER BY plays DESC) AS INTEGER) AS rank
      FROM c)
SELECT iso_year, week, song, plays, rank FROM r WHERE rank <= {k}
"""


def top_songs_per_week(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each ISO week, the most played titles as logged, with ties kept."""
    p = _plays(listen_events(spark, data_dir)).where(F.col("song").isNotNull())
    counts = p.groupBy(iso_year("ts").alias("iso_year"),
                       F.weekofyear(from_epoch_ms("ts")).alias("week"), "song").agg(
        F.count(F.lit(1)).alias("plays"))
    return top_k_with_ties(counts, ["iso_year", "week"], "plays", k).select(
        "iso_year", "week", "song", "plays", "rank")


_FACT_SQL = """
WITH f AS (
SELECT p.ts AS start_time,
       CAST(CAST(NULLIF(p.userid, '') AS INTEGER) AS VARCHAR) AS user_id,
       p.level, s.song_id, s.artist_id,
       CAST(p.sessionid AS VARCHAR) AS session_id, p.location, p.useragent AS user_agent
FROM (SELECT * FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL) p
LEFT JOIN (SELECT title, CAST(duration AS DECIMAL(9,5)) AS duration, song_id, artist_id
           FROM song_catalog) s
  ON p.song = s.title AND CAST(p.length AS DECIMAL(9,5)) = s.duration)
"""

TOP_ARTISTS_SQL_TEMPLATE = _FACT_SQL + """,
c AS (SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
      FROM f WHERE artist_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY listeners DESC) AS INTEGER) AS rank FROM c)
SELECT artist_id, listeners, plays, rank FROM r WHERE rank <= {k}
"""


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = staged_event_tables(spark, data_dir)
    return star.songplays_unkeyed(events, star.songs(catalog))


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Artists with the most distinct listeners in the fact, ties kept."""
    f = _fact(spark, data_dir).where(F.col("artist_id").isNotNull())
    members = f.groupBy("artist_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_artist = members.groupBy("artist_id").agg(
        F.count("user_id").cast("bigint").alias("listeners"),
        F.sum("n").cast("bigint").alias("plays"))
    return top_k_with_ties(per_artist, [], "listeners", k).select(
        "artist_id", "listeners", "plays", "rank")


MONTHLY_WITH_HISTORY_SQL = _FACT_SQL + """,
u AS (SELECT start_time, user_id, level, song_id FROM songplay_history
      UNION ALL SELECT start_time, user_id, level, song_id FROM f)
SELECT year(epoch_ms(start_time)) AS year, month(epoch_ms(start_time)) AS month,
       count(*) AS fact_rows, count(song_id) AS matched, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE level = 'paid') AS paid_rows
FROM u GROUP BY 1, 2
"""


def plays_monthly_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fact rows across the stored history and the newly built facts."""
    cols = ["start_time", "user_id", "level", "song_id"]
    u = songplay_history(spark, data_dir).select(*cols).unionByName(
        _fact(spark, data_dir).select(*cols))
    t = from_epoch_ms("start_time")
    keyed = u.select(F.year(t).alias("year"), F.month(t).alias("month"), "user_id",
                     F.col("song_id").isNotNull().cast("int").alias("m"),
                     (F.col("level") == "paid").cast("int").alias("paid"))
    members = keyed.groupBy("year", "month", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("m"), F.sum("paid").alias("paid"))
    return members.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("fact_rows"), F.sum("m").cast("bigint").alias("matched"),
        F.count("user_id").cast("bigint").alias("users"),
        F.sum("paid").cast("bigint").alias("paid_rows"))


RERUN_DUPLICATES_SQL = """
SELECT min(songplay_id) AS keep_id, count(*) AS copies, start_time, user_id, session_id
FROM songplay_history
GROUP BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
HAVING count(*) > 1
"""


def history_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows that repeat the same content under different keys."""
    h = songplay_history(spark, data_dir)
    content = [c for c in h.columns if c != "songplay_id"]
    return (h.groupBy(*content)
            .agg(F.min("songplay_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("keep_id", "copies", "start_time", "user_id", "session_id"))


# ---------------------------------------------------------------- sequences

SONG_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT sessionid, {_UID} AS uid, iteminsession, song
           FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL),
t AS (SELECT sessionid, uid, song AS from_song,
             lead(song) OVER (PARTITION BY sessionid, uid ORDER BY iteminsession, song) AS to_song
      FROM d)
SELECT from_song, to_song, count(*) AS transitions,
       count(DISTINCT (sessionid, uid)) AS sessions
FROM t WHERE to_song IS NOT NULL GROUP BY 1, 2
"""


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one logged title directly follows another within a session."""
    from pyspark.sql import Window

    p = _plays(listen_events(spark, data_dir)).where(F.col("song").isNotNull())
    d = p.select("sessionid", user_id_int("userid").alias("uid"), "iteminsession", "song").distinct()
    # A session is bounded by the app's inactivity timeout, so one window per session is small.
    w = Window.partitionBy("sessionid", "uid").orderBy("iteminsession", "song")
    t = d.select("sessionid", "uid", F.col("song").alias("from_song"),
                 F.lead("song").over(w).alias("to_song")).where(F.col("to_song").isNotNull())
    per_session = t.groupBy("from_song", "to_song", "sessionid", "uid").agg(
        F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("from_song", "to_song").agg(
        F.sum("n").cast("bigint").alias("transitions"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"))


CO_PLAYED_SQL_TEMPLATE = _FACT_SQL + """,
s AS (SELECT DISTINCT session_id, user_id, song_id FROM f WHERE song_id IS NOT NULL),
pairs AS (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS together
          FROM s a JOIN s b ON a.session_id = b.session_id
               AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.song_id <> b.song_id
          GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY song_id ORDER BY together DESC) AS INTEGER) AS rank
      FROM pairs)
SELECT song_id, other_song_id, together, rank FROM r WHERE rank <= {k}
"""


def co_played_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each matched song, the songs most often in the same sessions, ties kept.

    Pairs are formed once per session with song_a < song_b, counted, then
    mirrored; AQE's skew handling splits the self-join of very long sessions.
    """
    return co_played_from_fact(_fact(spark, data_dir), k)


def co_played_from_fact(fact: DataFrame, k: int = 10) -> DataFrame:
    """co_played_songs over a given fact table."""
    f = fact.where(F.col("song_id").isNotNull())
    s = f.select("session_id", "user_id", "song_id").distinct()
    a, b = s.alias("a"), s.alias("b")
    pairs = (a.join(b, (F.col("a.session_id") == F.col("b.session_id"))
                    & F.col("a.user_id").eqNullSafe(F.col("b.user_id"))
                    & (F.col("a.song_id") < F.col("b.song_id")))
             .groupBy(F.col("a.song_id").alias("x"), F.col("b.song_id").alias("y"))
             .agg(F.count(F.lit(1)).alias("together")))
    both = pairs.select(F.col("x").alias("song_id"), F.col("y").alias("other_song_id"), "together") \
        .unionByName(pairs.select(F.col("y").alias("song_id"), F.col("x").alias("other_song_id"),
                                  "together"))
    return top_k_with_ties(both, ["song_id"], "together", k).select(
        "song_id", "other_song_id", F.col("together").cast("bigint").alias("together"), "rank")



# Plain-SQL statements at the default k of each ranking report.
TOP_SONGS_SQL = TOP_SONGS_SQL_TEMPLATE.format(k=10)
TOP_SONGS_PER_WEEK_SQL = TOP_SONGS_PER_WEEK_SQL_TEMPLATE.format(k=5)
TOP_ARTISTS_SQL = TOP_ARTISTS_SQL_TEMPLATE.format(k=10)
CO_PLAYED_SQL = CO_PLAYED_SQL_TEMPLATE.format(k=10)


# ---------------------------------------------------------------- listening quality

SKIP_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT sessionid, {_UID} AS uid, iteminsession, song, ts, length
           FROM listen_events
           WHERE page = 'NextSong' AND song IS NOT NULL AND NULLIF(userid, '') IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY sessionid, uid
                               ORDER BY iteminsession NULLS LAST, ts NULLS LAST,
                                        song NULLS LAST, length NULLS LAST) AS next_ts FROM p)
SELECT song, count(*) AS plays,
       count(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL) AS followed,
       count(*) FILTER (WHERE next_ts - ts < length * 1000) AS skips,
       CAST(count(*) FILTER (WHERE next_ts - ts < length * 1000) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL), 0)
         AS skip_rate
FROM n GROUP BY song
"""


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each logged title is cut short: the next play starts before it could end.

    Titled plays with a user, one per distinct (session, user, position,
    title, time, length). A play is followed when a later play of the same
    session and user exists and its length is known; it is skipped when the
    next play starts less than its length after it. The window runs per
    session, whose length is bounded, never per user.
    """
    plays = (_with_user(_plays(listen_events(spark, data_dir))).where(F.col("song").isNotNull())
             .select("sessionid", "uid", "iteminsession", "song", "ts", "length").distinct())
    w = Window.partitionBy("sessionid", "uid").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("iteminsession", "ts", "song", "length")])
    nxt = plays.withColumn("next_ts", F.lead("ts").over(w))
    followed = F.col("next_ts").isNotNull() & F.col("length").isNotNull()
    skipped = followed & ((F.col("next_ts") - F.col("ts")) < F.col("length") * 1000)
    per_song = nxt.groupBy("song").agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.count(F.when(followed, 1)).cast("bigint").alias("followed"),
        F.count(F.when(skipped, 1)).cast("bigint").alias("skips"))
    return per_song.withColumn(
        "skip_rate", F.when(F.col("followed") > 0, F.col("skips") / F.col("followed")))


ARTIST_MONTHLY_SQL = _FACT_SQL + """,
d AS (SELECT DISTINCT song_id, CAST(duration AS DECIMAL(9,5)) AS duration FROM song_catalog)
SELECT f.artist_id, year(epoch_ms(f.start_time)) AS year, month(epoch_ms(f.start_time)) AS month,
       count(*) AS plays, count(DISTINCT f.user_id) AS listeners,
       CAST(sum(d.duration) AS DOUBLE) / 3600 AS hours
FROM f JOIN d ON f.song_id = d.song_id
WHERE f.artist_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def artist_listening_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and catalog listening hours per matched artist and calendar month.

    Hours use the catalog duration of each matched song (one duration per
    song id), summed exactly as decimals. Plays are pre-counted per
    (artist, month, user, song) before the join with durations, so a hot
    song's plays meet its duration once per listener and month.
    """
    fact = _fact(spark, data_dir).where(F.col("artist_id").isNotNull())
    t = from_epoch_ms("start_time")
    keyed = (fact.groupBy("artist_id", F.year(t).alias("year"), F.month(t).alias("month"),
                          "user_id", "song_id").agg(F.count(F.lit(1)).alias("n")))
    durations = (song_catalog(spark, data_dir)
                 .select("song_id", F.col("duration").cast("decimal(9,5)").alias("duration"))
                 .distinct())
    joined = keyed.join(durations, "song_id")
    per_user = joined.groupBy("artist_id", "year", "month", "user_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("duration") * F.col("n")).alias("seconds"))
    return per_user.groupBy("artist_id", "year", "month").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.count("user_id").cast("bigint").alias("listeners"),
        (F.sum("seconds").cast("double") / 3600).alias("hours"))


# A session's last event is its latest ts; equal times fall to the higher item
# position, then the later page name. NULLs sort lowest, as in a struct maximum.
EXIT_PAGES_SQL = f"""
WITH e AS (SELECT page, row_number() OVER (
                  PARTITION BY sessionid, {_UID}
                  ORDER BY ts DESC NULLS LAST, iteminsession DESC NULLS LAST, page DESC NULLS LAST) AS rn
           FROM listen_events)
SELECT page, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM e WHERE rn = 1 GROUP BY page
"""


def session_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many (session, user) pairs end on each page, and their share of all sessions.

    The page a session ends on shows where listeners leave the app (a Logout,
    an Error, a Cancel, or simply the last song). Each session's last event is
    one ``max`` of (ts, item position, page) per (session id, user), an
    aggregate that combines before its shuffle, so a long shared-account
    session never gathers in one task and no window is needed.
    """
    e = listen_events(spark, data_dir).select(
        "sessionid", user_id_int("userid").alias("uid"),
        F.struct("ts", "iteminsession", "page").alias("event"))
    last = e.groupBy("sessionid", "uid").agg(F.max("event").alias("last"))
    ends = last.groupBy(F.col("last.page").alias("page")).agg(F.count(F.lit(1)).alias("sessions"))
    # One row per page name: the app's screens are a small fixed set, so the
    # total over all of them is taken in one task.
    total = F.sum("sessions").over(Window.partitionBy())
    return ends.select("page", "sessions", (F.col("sessions") / total).alias("share"))


# ---------------------------------------------------------------- personal recaps

USER_TOP_ARTISTS_SQL_TEMPLATE = _FACT_SQL + """,
c AS (SELECT user_id, year(epoch_ms(start_time)) AS year, month(epoch_ms(start_time)) AS month,
             artist_id, count(*) AS plays
      FROM f WHERE artist_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY user_id, year, month ORDER BY plays DESC) AS INTEGER)
                AS rank FROM c)
SELECT user_id, year, month, artist_id, plays, rank FROM r WHERE rank <= {k}
"""
USER_TOP_ARTISTS_SQL = USER_TOP_ARTISTS_SQL_TEMPLATE.format(k=3)


def user_top_artists_monthly(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's k most-played matched artists per calendar month (UTC), ties kept.

    The material of a personal monthly recap. Plays are counted per (user,
    month, artist) with a combinable count, so the shared account's rows fold
    before the shuffle; the ranking then sees only the distinct play counts
    of one user-month, never its plays.
    """
    f = _fact(spark, data_dir).where(F.col("artist_id").isNotNull() & F.col("user_id").isNotNull())
    t = from_epoch_ms("start_time")
    counts = f.groupBy("user_id", F.year(t).alias("year"), F.month(t).alias("month"),
                       "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    return top_k_with_ties(counts, ["user_id", "year", "month"], "plays", k).select(
        "user_id", "year", "month", "artist_id", "plays", "rank")


# ---------------------------------------------------------------- catalog coverage

UNPLAYED_SONGS_SQL = """
SELECT s.song_id, s.title, s.artist_id, s.year, CAST(s.duration AS DECIMAL(9,5)) AS duration
FROM song_catalog s
WHERE NOT EXISTS (SELECT 1 FROM listen_events p
                  WHERE p.page = 'NextSong' AND p.song = s.title
                    AND CAST(p.length AS DECIMAL(9,5)) = CAST(s.duration AS DECIMAL(9,5)))
"""


def unplayed_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records that no play matches, by the fact's own rule (exact title and duration).

    The counterpart of the unmatched play titles: songs the catalog holds but
    nobody heard in the log, repeats of a record kept as stored. The plays are
    first cut to their distinct (title, length) pairs, which folds a hit's
    plays before the shuffle, then the catalog is anti-joined against them.
    """
    events, catalog = staged_event_tables(spark, data_dir)
    heard = star.titled_plays(events).select(
        F.col("song").alias("title"), F.col("length").alias("duration")).distinct()
    songs = star.songs(catalog)
    return songs.join(heard, ["title", "duration"], "left_anti").select(*songs.columns)
