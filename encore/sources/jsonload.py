"""Raw JSON to typed staging rows, with a reason for every row that cannot load.

Log lines are mapped by position: column i takes the value at the i-th path of
a paths list (the stand-in for the log's paths file). Song files are mapped by
key name. Every body is parsed once into a VARIANT and each column is read
from it as text, then cast under strict rules:

* a blank body is skipped; any other body, trimmed, must be exactly one JSON
  object (not an array, not two objects, not cut off);
* a missing key or JSON null gives NULL; unknown keys are ignored;
* numbers may be quoted, and '' in a numeric column gives NULL;
* integers must be integral and in range, DECIMAL(9,5) rounds half up and
  must fit, strings must fit their width in UTF-8 bytes.

The result keeps the input columns, adds the typed columns and a ``reason``
column (NULL when the row loads). The strict loaders fail the whole load when
any reason is set; the quarantine loaders set those rows aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import fresh_dir
from encore.tables import STAGING_EVENTS, STAGING_SONGS, TableSpec

# The paths file for the event log: one JSONPath per staging_events column, in column order.
EVENT_JSON_PATHS = (
    "$['artist']", "$['auth']", "$['firstName']", "$['gender']",
    "$['itemInSession']", "$['lastName']", "$['length']", "$['level']",
    "$['location']", "$['method']", "$['page']", "$['registration']",
    "$['sessionId']", "$['song']", "$['status']", "$['ts']",
    "$['userAgent']", "$['userId']",
)

_INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


class LoadError(RuntimeError):
    """A strict load found rows that cannot be loaded; nothing was written."""


def song_json_paths(spec: TableSpec = STAGING_SONGS) -> tuple[str, ...]:
    """Paths that read each column from the key of the same name."""
    return tuple(f"$['{c}']" for c in spec.names)


def is_blank(body: Column) -> Column:
    return body.isNull() | body.rlike(r"^\s*$")


def is_object(body: Column) -> Column:
    """Whether a text is exactly one JSON object, apart from white space around it."""
    trimmed = F.trim(body, F.lit(" \t\r\n"))
    # Wrapping the text in brackets makes "{..}{..}" invalid (NULL) and "{..},{..}" length 2.
    # "{..}{..}" gives NULL, which must count as "not one object", never as unknown.
    single = F.coalesce(
        F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1, F.lit(False))
    return F.coalesce(trimmed.startswith("{"), F.lit(False)) & single


#: How JSON writes a number; casts alone also take NaN, Infinity and trailing type letters.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
#: Digits other than 0 after the point, and no exponent that could move them before it.
_FRACTION = r"^-?[0-9]+\.[0-9]*[1-9][0-9]*$"


def _typed(raw: Column, name: str, dtype: str, width: int | None) -> tuple[Column, Column]:
    """(typed value, failure reason or NULL) for one column read as text."""
    if dtype == "string":
        bad = raw.isNotNull() & (F.octet_length(raw) > F.lit(width or 250))
        return raw, F.when(bad, F.lit(f"{name} longer than {width or 250} bytes"))
    text = F.nullif(F.trim(raw), F.lit(""))
    number = F.when(text.rlike(_NUMBER), text)
    if dtype in _INT_RANGE:
        lo, hi = _INT_RANGE[dtype]
        # Most numbers are written as they print again; only the others need the patterns below.
        plain = text.try_cast(dtype)
        exact = F.coalesce(F.when(plain.cast("string") == text, plain), number.try_cast(dtype))
        dec = F.when(~number.rlike(_FRACTION), number.try_cast("decimal(38,18)"))
        integral = dec.isNotNull() & (dec == F.floor(dec)) & dec.between(lo, hi)
        value = F.coalesce(exact, F.when(integral, dec.cast(dtype)))
        reason = f"{name} is not an integer in range"
    else:
        value = number.try_cast(dtype)
        if dtype in ("float", "double"):  # too large a number is cast to infinity
            value = F.when(F.abs(value) < F.lit(float("inf")), value)
        reason = f"{name} is not a valid {dtype}"
    return value, F.when(text.isNotNull() & value.isNull(), F.lit(reason))


def parse_json_rows(
    df: DataFrame,
    spec: TableSpec,
    paths: Sequence[str],
    body: str = "body",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed ``spec`` columns and a ``reason`` for each non-blank body of ``df``."""
    if len(paths) != len(spec.columns):
        raise LoadError(
            f"{len(paths)} JSON paths for {len(spec.columns)} columns of {spec.name}"
        )
    rows = df.where(~is_blank(F.col(body)))
    # Parse once into a VARIANT, pull every column out as text, then type and
    # check: small steps that each fit whole-stage code generation.
    # The parse sits inside a one-row generator: the optimizer pushes filters
    # and merges projections through plain projections, which would copy the
    # parse into every later filter and column, but not through a generator.
    # So each body is parsed exactly once however the result is used.
    parsed = rows.select(
        *[F.col(k) for k in keep], F.col(body).alias("_body"),
        F.explode(F.array(F.struct(F.try_parse_json(F.col(body)).alias("v")))).alias("_p"),
    ).select(*keep, "_body", F.col("_p.v").alias("_v"))
    texts = parsed.select(
        *keep,
        (F.col("_v").isNotNull() & is_object(F.col("_body"))).alias("_shaped"),
        *[F.variant_get(F.col("_v"), path, "string").alias(f"_raw_{name}")
          for (name, _), path in zip(spec.columns, paths)])
    values, reasons = [], [F.when(~F.col("_shaped"), F.lit("not exactly one JSON object"))]
    for name, dtype in spec.columns:
        value, why = _typed(F.col(f"_raw_{name}"), name, dtype, spec.widths.get(name))
        values.append(value.alias(name))
        reasons.append(why)
    # The typed row goes through the same kind of generator, so a later filter
    # on the reason stops here instead of re-running the typing below it.
    out = texts.select(
        *keep,
        F.explode(F.array(F.struct(F.coalesce(*reasons).alias("reason"), *values))).alias("_t"),
    ).select(*keep, "_t.*")
    loaded = F.col("reason").isNull()
    return out.select(
        *keep, "reason",
        *[F.when(loaded, F.col(c)).alias(c) for c in spec.names],
    )


def parse_event_lines(lines: DataFrame, paths: Sequence[str] = EVENT_JSON_PATHS,
                      keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Log lines (one JSON object per line) to staging_events columns plus reason."""
    return parse_json_rows(lines, STAGING_EVENTS, paths, keep=keep)


def parse_song_files(files: DataFrame, keep: Sequence[str] = ("file",)) -> DataFrame:
    """Song files (one JSON object per file) to staging_songs columns plus reason."""
    return parse_json_rows(files, STAGING_SONGS, song_json_paths(), keep=keep)


def quarantine_view(parsed: DataFrame, spec: TableSpec, keep: Sequence[str]) -> DataFrame:
    """Every non-blank input row with loaded flag, reason and the staged values."""
    return parsed.select(
        *keep, F.col("reason").isNull().alias("loaded"), "reason", *spec.names
    )


def loadable(parsed: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, *spec.names)


LOAD_MARK = "unloadable row:"


def all_or_nothing(parsed: DataFrame, spec: TableSpec, what: str,
                   keep: Sequence[str] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """The loadable columns of ``parsed``, or a :class:`LoadError` if any row has a reason.

    The rows are parsed and checked once, while they are written to a new
    folder below the work root. Callers append the returned rows, so no table
    is touched before the whole input has passed, whatever the output committer.
    """
    first = spec.names[0]
    bad = F.col("reason").isNotNull()
    guard = F.when(bad, F.raise_error(F.concat(F.lit(f"{LOAD_MARK} {what}: "), F.col("reason"))))
    rows = parsed.select(*keep, guard.otherwise(F.col(first)).alias(first), *spec.names[1:])
    path = fresh_dir(parsed.sparkSession, "checked")
    strict_write(lambda: rows.write.partitionBy(*partition_by).parquet(path))
    return parsed.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def strict_write(write) -> None:
    """Run ``write()``; a failure caused by an unloadable row becomes a :class:`LoadError`."""
    try:
        write()
    except Exception as error:
        text = str(error)
        at = text.find(LOAD_MARK)
        if at < 0:
            raise
        detail = text[at + len(LOAD_MARK):].split("\n")[0].split(" SQLSTATE")[0].strip()
        raise LoadError(f"rows cannot be loaded, e.g. {detail}") from None
