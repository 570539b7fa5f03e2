"""Epoch-millisecond event time and its calendar fields.

Event time travels as epoch milliseconds in a bigint. It is turned into a
zone-less timestamp (TIMESTAMP_NTZ) so every field reads the UTC wall clock,
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names are upper case and blank-padded to the longest name (WEDNESDAY, SEPTEMBER).
NAME_WIDTH = 9
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less timestamp holding the UTC wall clock."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def as_float32_ms(ms: Column | str) -> Column:
    """Round epoch milliseconds to the nearest 4-byte float, as a REAL column stores them."""
    return _col(ms).cast("float").cast("bigint")


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(from_epoch_ms(ms))


def hour_start(ms: Column | str) -> Column:
    """The instant truncated to its UTC hour, in epoch milliseconds."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(MS_PER_HOUR))


def floor_to(ms: Column | str, unit_ms: int) -> Column:
    c = _col(ms)
    return c - F.pmod(c, F.lit(unit_ms))


def month_name(t: Column) -> Column:
    return F.rpad(F.upper(F.date_format(t, "MMMM")), NAME_WIDTH, " ")


def weekday_name(t: Column) -> Column:
    return F.rpad(F.upper(F.date_format(t, "EEEE")), NAME_WIDTH, " ")


def calendar_columns(ms: Column | str) -> list[Column]:
    """hour, day, ISO week, month name, calendar year and weekday name of an instant."""
    t = from_epoch_ms(ms)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        month_name(t).alias("month"),
        F.year(t).alias("year"),
        weekday_name(t).alias("weekday"),
    ]


def iso_year(ms: Column | str) -> Column:
    """ISO-8601 week-numbering year: the year of the Thursday of the instant's week."""
    d = utc_date(ms)
    thursday = F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7))
    return F.year(thursday)


def monday_of_week(ms: Column | str) -> Column:
    """Monday of the UTC week holding the instant."""
    return F.date_trunc("week", from_epoch_ms(ms)).cast("date")
