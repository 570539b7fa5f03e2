"""Star-schema jobs over the landed tables: build, check, store and audit.

``listen_events`` stands for staging_events and ``song_catalog`` for
staging_songs. Builders that store a table check it first and return what
they read back from storage. Each ``*_SQL`` constant states the same result
in plain SQL over the landed tables, for testing against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import quality, star
from encore.plans import warehouse
from encore.session import fresh_namespace, work_root
from encore.sources.tables import (listen_events, song_catalog, songplay_history,
                                   staged_event_tables, staged_events, staged_songs)
from encore.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec

# ---------------------------------------------------------------- the same results in plain SQL

USERS_SQL = """
SELECT DISTINCT CAST(NULLIF(userid, '') AS INTEGER) AS user_id, firstname AS first_name,
       lastname AS last_name, gender, level
FROM listen_events
WHERE page = 'NextSong' AND NULLIF(userid, '') IS NOT NULL
"""

SONGS_SQL = """
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(9,5)) AS duration
FROM song_catalog
"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS FLOAT) AS latitude, CAST(artist_longitude AS FLOAT) AS longitude
FROM song_catalog
WHERE artist_id IS NOT NULL
"""

_TIME_TEMPLATE = """
SELECT start_time, hour(t) AS hour, day(t) AS day, weekofyear(t) AS week,
       rpad(upper(monthname(t)), 9, ' ') AS month, year(t) AS year,
       rpad(upper(dayname(t)), 9, ' ') AS weekday
FROM (SELECT {start} AS start_time, epoch_ms({start}) AS t
      FROM listen_events WHERE page = 'NextSong')
"""
TIME_SQL = _TIME_TEMPLATE.format(start="ts")
TIME_FLOAT32_SQL = _TIME_TEMPLATE.format(start="CAST(CAST(ts AS FLOAT) AS BIGINT)")

SONGPLAYS_UNKEYED_SQL = """
SELECT p.ts AS start_time,
       CAST(CAST(NULLIF(p.userid, '') AS INTEGER) AS VARCHAR) AS user_id,
       p.level, s.song_id, s.artist_id,
       CAST(p.sessionid AS VARCHAR) AS session_id, p.location, p.useragent AS user_agent
FROM (SELECT * FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL) p
LEFT JOIN (SELECT title, CAST(duration AS DECIMAL(9,5)) AS duration, song_id, artist_id
           FROM song_catalog) s
  ON p.song = s.title AND CAST(p.length AS DECIMAL(9,5)) = s.duration
"""

SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST,
         level NULLS LAST, song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST,
         location NULLS LAST, user_agent NULLS LAST) AS BIGINT) AS songplay_id, *
FROM ({SONGPLAYS_UNKEYED_SQL}) f
"""

MATCH_COUNTS_SQL = """
WITH p AS (SELECT song, CAST(length AS DECIMAL(9,5)) AS length, count(*) AS plays
           FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT title, CAST(duration AS DECIMAL(9,5)) AS duration, count(*) AS matches
           FROM song_catalog GROUP BY 1, 2)
SELECT p.song, p.length, p.plays, COALESCE(m.matches, 0) AS matches,
       p.plays * greatest(COALESCE(m.matches, 0), 1) AS fact_rows
FROM p LEFT JOIN m ON p.song = m.title AND p.length = m.duration
"""

STAR_CTES_SQL = f"""
WITH users AS ({USERS_SQL}), songs AS ({SONGS_SQL}), artists AS ({ARTISTS_SQL}),
     "time" AS ({TIME_SQL}), songplays AS ({SONGPLAYS_SQL})
"""


def _repeated_key_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
       CAST(sum(c) AS BIGINT) AS "rows", count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM "{table}" GROUP BY ALL) g
WHERE {key} IS NOT NULL GROUP BY {key} HAVING sum(c) > 1"""


REPEATED_KEYS_SQL = STAR_CTES_SQL + " UNION ALL ".join(
    _repeated_key_sql(s.name, s.key) for s in (USERS, SONGS, ARTISTS, TIME, SONGPLAYS))

_REQUIRED = {
    "songplays": ["start_time", "user_id", "level", "session_id", "location", "user_agent"],
    "users": list(USERS.names), "songs": list(SONGS.names),
    "artists": ["artist_id", "name"], "time": list(TIME.names),
}

NULL_COUNTS_SQL = STAR_CTES_SQL + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM \"{t}\""
    for t, cols in _REQUIRED.items() for c in cols)

ORPHAN_KEYS_SQL = STAR_CTES_SQL + """,
checks AS (
  SELECT 'users' AS dimension, f.user_id IS NOT NULL AS has_key,
         f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT CAST(user_id AS VARCHAR) FROM users) AS orphan
  FROM songplays f
  UNION ALL
  SELECT 'songs', f.song_id IS NOT NULL,
         f.song_id IS NOT NULL AND f.song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
  FROM songplays f
  UNION ALL
  SELECT 'artists', f.artist_id IS NOT NULL,
         f.artist_id IS NOT NULL AND f.artist_id NOT IN (SELECT artist_id FROM artists)
  FROM songplays f
  UNION ALL
  SELECT 'time', f.start_time IS NOT NULL,
         f.start_time IS NOT NULL AND f.start_time NOT IN (SELECT start_time FROM "time")
  FROM songplays f)
SELECT dimension, count(*) FILTER (WHERE has_key) AS checked,
       count(*) FILTER (WHERE orphan) AS orphans
FROM checks GROUP BY dimension
"""

PLAYS_WITH_DIMENSIONS_SQL = STAR_CTES_SQL + """
SELECT f.songplay_id, f.start_time, f.user_id, u.first_name, u.last_name, u.gender, f.level,
       f.artist_id, a.name AS artist_name, a.location AS artist_location
FROM songplays f
LEFT JOIN users u ON f.user_id = CAST(u.user_id AS VARCHAR) AND f.level = u.level
LEFT JOIN artists a ON f.artist_id = a.artist_id
"""

APPEND_SONGPLAYS_SQL = f"""
WITH m AS (SELECT max(songplay_id) AS mx FROM songplay_history)
SELECT * FROM songplay_history
UNION ALL
SELECT songplay_id + (SELECT mx FROM m) AS songplay_id, start_time, user_id, level, song_id,
       artist_id, session_id, location, user_agent
FROM ({SONGPLAYS_SQL}) f
"""

# ---------------------------------------------------------------- builders


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.users(staged_events(listen_events(spark, data_dir)))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songs(staged_songs(song_catalog(spark, data_dir)))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.artists(staged_songs(song_catalog(spark, data_dir)))


def build_time(spark: SparkSession, data_dir: str, ts_precision: str = "exact") -> DataFrame:
    return star.time(staged_events(listen_events(spark, data_dir)), ts_precision)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = staged_event_tables(spark, data_dir)
    return star.songplays(events, star.songs(catalog))


def build_songplays_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = staged_event_tables(spark, data_dir)
    return star.songplays_unkeyed(events, star.songs(catalog))


def _store(spark: SparkSession, df: DataFrame, spec: TableSpec, label: str) -> DataFrame:
    """Check, write into a fresh namespace with the declared layout, read back."""
    namespace = fresh_namespace(spark, label)
    warehouse.create_table(spark, namespace, spec)
    warehouse.append(df, namespace, spec)
    return warehouse.read(spark, namespace, spec.name)


# ---------------------------------------------------------------- jobs


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: distinct attribute tuples of plays with a user, stored sorted by user_id."""
    return _store(spark, build_users(spark, data_dir), USERS, "users")


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: every catalog record, stored bucketed by song_id and sorted by year."""
    return _store(spark, build_songs(spark, data_dir), SONGS, "songs")


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: distinct artist tuples, stored sorted by artist_id."""
    return _store(spark, build_artists(spark, data_dir), ARTISTS, "artists")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension with exact start times, stored sorted by start_time."""
    return _store(spark, build_time(spark, data_dir), TIME, "time")


def dim_time_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension with start times rounded to 4-byte floats, as a REAL column keeps them."""
    return build_time(spark, data_dir, "float32")


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play fact with generated keys, checked and stored bucketed by songplay_id."""
    return _store(spark, build_songplays(spark, data_dir), SONGPLAYS, "songplays")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows keyed 1..n in (start_time, ..., user_agent) order, NULLs last."""
    return build_songplays(spark, data_dir)


def match_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct (title, length) of titled plays: plays, catalog matches and fact rows.

    Both sides are aggregated to one row per (title, duration) before the
    join, so a hit song's millions of plays become one row.
    """
    events, catalog = staged_event_tables(spark, data_dir)
    p = (star.titled_plays(events).groupBy("song", "length")
         .agg(F.count(F.lit(1)).alias("plays")))
    m = (star.songs(catalog).groupBy("title", "duration")
         .agg(F.count(F.lit(1)).alias("matches")))
    joined = p.join(m, (p["song"] == m["title"]) & (p["length"] == m["duration"]), "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return joined.select(
        "song", "length", F.col("plays").cast("bigint").alias("plays"), matches.alias("matches"),
        (F.col("plays") * F.greatest(matches, F.lit(1))).cast("bigint").alias("fact_rows"))


def _star_frames(spark: SparkSession, data_dir: str, keyed: bool = True) -> dict[str, DataFrame]:
    events, catalog = staged_event_tables(spark, data_dir)
    song_rows = star.songs(catalog)
    fact = (star.songplays(events, song_rows) if keyed
            else star.songplays_unkeyed(events, song_rows))
    return {"users": star.users(events), "songs": song_rows, "artists": star.artists(catalog),
            "time": star.time(events), "songplays": fact}


def check_not_null(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """NULL counts per star table and required column, computed before any write."""
    frames = _star_frames(spark, data_dir, keyed=False)
    report = quality.union_all(
        quality.null_counts(frames[t], t, cols) for t, cols in _REQUIRED.items())
    if enforce:
        bad = report.where(F.col("nulls") > 0).limit(1).collect()
        if bad:
            raise quality.ConstraintViolation(
                f"{bad[0]['table_name']}.{bad[0]['column_name']} has {bad[0]['nulls']} NULLs")
    return report


def string_widths(df: DataFrame, narrow: dict[str, int], default: int = 250) -> dict[str, int]:
    return {f.name: narrow.get(f.name, default)
            for f in df.schema.fields if f.dataType.simpleString() == "string"}


# Declared byte widths of the staging columns that are not VARCHAR(250).
NARROW_WIDTHS = {"gender": 1, "method": 5, "level": 10, "page": 20, "artist_id": 18, "song_id": 18}


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than their declared width in UTF-8 bytes, per staging string column."""
    events = listen_events(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return quality.width_report(events, "staging_events", string_widths(events, NARROW_WIDTHS)) \
        .unionByName(quality.width_report(
            catalog, "staging_songs", string_widths(catalog, NARROW_WIDTHS)))


def width_report_sql(columns: dict[str, list[str]]) -> str:
    parts = []
    for (table, source), cols in columns.items():
        for c in cols:
            w = NARROW_WIDTHS.get(c, 250)
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {w} AS width, "
                f"count(*) FILTER (WHERE strlen({c}) > {w}) AS too_long, "
                f"CAST(max(strlen({c})) AS INTEGER) AS max_bytes FROM {source}")
    return " UNION ALL ".join(parts)


WIDTHS_SQL = width_report_sql({
    ("staging_events", "listen_events"): [
        "artist", "auth", "firstname", "gender", "lastname", "level", "location", "method",
        "page", "song", "useragent", "userid"],
    ("staging_songs", "song_catalog"): [
        "artist_id", "artist_location", "artist_name", "song_id", "title"],
})


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared primary-key values that repeat in the built star tables."""
    frames = _star_frames(spark, data_dir)
    specs = {"users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME,
             "songplays": SONGPLAYS}
    return quality.union_all(
        quality.repeated_keys(frames[t], t, specs[t].key) for t in specs)


def _orphans(fact_keys: DataFrame, dim_keys: DataFrame, name: str) -> DataFrame:
    """checked/orphans for one dimension; fact keys are pre-counted before the join."""
    counted = (fact_keys.where(F.col("k").isNotNull()).groupBy("k")
               .agg(F.count(F.lit(1)).alias("n")))
    present = dim_keys.where(F.col("k").isNotNull()).distinct().withColumn("found", F.lit(True))
    joined = counted.join(present, "k", "left")
    return joined.agg(
        F.lit(name).alias("dimension"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("orphans"))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose user, song, artist or time key is missing from its dimension."""
    frames = _star_frames(spark, data_dir, keyed=False)
    work_root(spark)
    # Stored once, because each dimension reads the keys and the fact is a join.
    fact = frames["songplays"].select("user_id", "song_id", "artist_id", "start_time").checkpoint()
    pairs = [
        ("users", fact.select(F.col("user_id").alias("k")),
         frames["users"].select(F.col("user_id").cast("string").alias("k"))),
        ("songs", fact.select(F.col("song_id").alias("k")),
         frames["songs"].select(F.col("song_id").alias("k"))),
        ("artists", fact.select(F.col("artist_id").alias("k")),
         frames["artists"].select(F.col("artist_id").alias("k"))),
        ("time", fact.select(F.col("start_time").alias("k")),
         frames["time"].select(F.col("start_time").alias("k"))),
    ]
    return quality.union_all(_orphans(f, d, n) for n, f, d in pairs)


def plays_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to users (on id text and level) and artists; repeated keys fan out rows."""
    frames = _star_frames(spark, data_dir)
    f = frames["songplays"].alias("f")
    u = frames["users"].withColumn("uid", F.col("user_id").cast("string")).alias("u")
    a = frames["artists"].alias("a")
    with_users = star.join_dimension(
        f, u, (F.col("f.user_id") == F.col("u.uid")) & (F.col("f.level") == F.col("u.level")))
    joined = star.join_dimension(with_users, a, F.col("f.artist_id") == F.col("a.artist_id"))
    return joined.select(
        "f.songplay_id", "f.start_time", "f.user_id", "u.first_name", "u.last_name",
        "u.gender", "f.level", "f.artist_id", F.col("a.name").alias("artist_name"),
        F.col("a.location").alias("artist_location"))


def append_songplays_continue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly built facts to the stored fact table with keys after its largest key."""
    namespace = fresh_namespace(spark, "songplays_append")
    warehouse.create_table(spark, namespace, SONGPLAYS)
    warehouse.append(songplay_history(spark, data_dir), namespace, SONGPLAYS)
    new_rows = build_songplays_unkeyed(spark, data_dir)
    warehouse.append_by_name(new_rows, namespace, SONGPLAYS,
                             [c for c in SONGPLAYS.names if c != "songplay_id"])
    return warehouse.read(spark, namespace, SONGPLAYS.name)


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the users builder's result to an existing users table by column position."""
    namespace = fresh_namespace(spark, "users_append")
    table = f"{namespace}.users"
    spark.sql(f"CREATE TABLE {table} (user_id int, first_name string, last_name string, "
              "gender string, level string) USING parquet")
    warehouse.append_by_position(build_users(spark, data_dir), table)
    return spark.table(table)
