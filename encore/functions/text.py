"""Small text rules used by the reports, as built-in column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAY_PAGE = "NextSong"
CANCEL_PAGE = "Cancel Confirmed"


def user_id_int(userid: Column | str = "userid") -> Column:
    """The app's text user id as an int; '' (logged out or guest) becomes NULL."""
    c = F.col(userid) if isinstance(userid, str) else userid
    return F.nullif(c, F.lit("")).cast("int")


def has_user(userid: Column | str = "userid") -> Column:
    c = F.col(userid) if isinstance(userid, str) else userid
    return c.isNotNull() & (c != "")


def fold_key(c: Column) -> Column:
    """Trim blanks at both ends and lower-case (simple case folding)."""
    return F.lower(F.trim(c))


@F.pandas_udf(T.StringType())
def _nfkc_fold(values: pd.Series) -> pd.Series:
    return values.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).lower().split())
    )


def normalize_text(c: Column) -> Column:
    """NFKC, lower case, trimming, and one blank for every run of white space.

    Spark has no Unicode normalization built in, so this is an Arrow-batched
    pandas UDF. Callers apply it to distinct values, not to every row.
    """
    return _nfkc_fold(c)


def platform(user_agent: Column) -> Column:
    """Client platform of a user agent; the first rule that holds wins."""
    ua = user_agent
    return (
        F.when(ua.isNull(), F.lit(None).cast("string"))
        .when(ua.contains("iPhone") | ua.contains("iPad"), "iOS")
        .when(ua.contains("Android"), "Android")
        .when(ua.contains("Windows"), "Windows")
        .when(ua.contains("Macintosh"), "Mac")
        .when(ua.contains("Linux"), "Linux")
        .otherwise("Other")
    )


def state_codes(location: Column) -> Column:
    """The distinct state codes after the last comma of a location ('NY-NJ-PA' gives three)."""
    tail = F.trim(F.regexp_extract(location, r",([^,]*)$", 1))
    return F.array_distinct(F.split(tail, "-"))
