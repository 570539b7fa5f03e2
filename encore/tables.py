"""Declared tables of the warehouse: two staging tables and a star schema.

Each :class:`TableSpec` carries what the warehouse declares about a table:
column types, required (NOT NULL) columns, string widths in UTF-8 bytes, the
primary key (declared, not enforced), and the physical layout (hash
distribution becomes bucketing, the sort key becomes sorted files).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    bucket_by: str | None = None
    sort_by: str | None = None
    generated_key: str | None = None

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


STAGING_EVENTS = TableSpec(
    name="staging_events",
    columns=(
        ("artist", "string"), ("auth", "string"), ("firstName", "string"),
        ("gender", "string"), ("itemInSession", "int"), ("lastName", "string"),
        ("length", "decimal(9,5)"), ("level", "string"), ("location", "string"),
        ("method", "string"), ("page", "string"), ("registration", "double"),
        ("sessionId", "int"), ("song", "string"), ("status", "int"),
        ("ts", "bigint"), ("userAgent", "string"), ("userId", "int"),
    ),
    # VARCHAR(n) and CHAR(n) widths in bytes.
    widths={"artist": 250, "auth": 250, "firstName": 250, "gender": 1,
            "lastName": 250, "level": 10, "location": 250, "method": 5,
            "page": 20, "song": 250, "userAgent": 250},
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    columns=(
        ("artist_id", "string"), ("artist_latitude", "float"),
        ("artist_location", "string"), ("artist_longitude", "float"),
        ("artist_name", "string"), ("duration", "decimal(9,5)"),
        ("num_songs", "int"), ("song_id", "string"), ("title", "string"),
        ("year", "int"),
    ),
    widths={"artist_id": 18, "artist_location": 250, "artist_name": 250,
            "song_id": 18, "title": 250},
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(
        ("songplay_id", "bigint"), ("start_time", "bigint"), ("user_id", "string"),
        ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
        ("session_id", "string"), ("location", "string"), ("user_agent", "string"),
    ),
    required=("songplay_id", "start_time", "user_id", "level", "session_id",
              "location", "user_agent"),
    widths={"user_id": 18, "level": 10, "song_id": 18, "artist_id": 18,
            "session_id": 18, "location": 250, "user_agent": 250},
    key="songplay_id", bucket_by="songplay_id", sort_by="start_time",
    generated_key="songplay_id",
)

USERS = TableSpec(
    name="users",
    columns=(("user_id", "int"), ("first_name", "string"), ("last_name", "string"),
             ("gender", "string"), ("level", "string")),
    required=("user_id", "first_name", "last_name", "gender", "level"),
    widths={"first_name": 250, "last_name": 250, "gender": 1, "level": 10},
    key="user_id", sort_by="user_id",
)

SONGS = TableSpec(
    name="songs",
    columns=(("song_id", "string"), ("title", "string"), ("artist_id", "string"),
             ("year", "int"), ("duration", "decimal(9,5)")),
    required=("song_id", "title", "artist_id", "year", "duration"),
    widths={"song_id": 18, "title": 250, "artist_id": 18},
    key="song_id", bucket_by="song_id", sort_by="year",
)

ARTISTS = TableSpec(
    name="artists",
    columns=(("artist_id", "string"), ("name", "string"), ("location", "string"),
             ("latitude", "float"), ("longitude", "float")),
    required=("artist_id", "name"),
    widths={"artist_id": 18, "name": 250, "location": 250},
    key="artist_id", sort_by="artist_id",
)

TIME = TableSpec(
    name="time",
    columns=(("start_time", "bigint"), ("hour", "int"), ("day", "int"),
             ("week", "int"), ("month", "string"), ("year", "int"),
             ("weekday", "string")),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    widths={"month": 10, "weekday": 10},
    key="start_time", sort_by="start_time",
)

STAR_TABLES = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
STAGING_TABLES = (STAGING_SONGS, STAGING_EVENTS)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}
