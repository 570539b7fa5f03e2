"""Constraint checks the storage layer does not enforce.

Parquet tables accept NULL in NOT NULL columns and ignore declared keys, so
the checks run as DataFrame aggregates before a write. Every count for one
table comes from a single aggregate pass, and only that one summary row
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.tables import TableSpec


class ConstraintViolation(RuntimeError):
    """A write was refused because rows break a declared constraint."""


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def null_counts(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """One row per required column: (table_name, column_name, nulls), zeros included."""
    if not required:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, nulls bigint")
    counts = df.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("nulls"))
             for c in required]
    return counts.select(F.explode(F.array(*pairs)).alias("x")).select(
        F.lit(table_name).alias("table_name"), "x.column_name",
        F.col("x.nulls").cast("bigint").alias("nulls"))


def width_report(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """(table_name, column_name, width, too_long, max_bytes) per string column.

    Lengths are UTF-8 bytes, blanks included; NULL is never too long.
    """
    cols = list(widths)
    aggs = []
    for c in cols:
        nbytes = F.octet_length(F.col(c))
        aggs += [_count_if(nbytes > widths[c]).alias(f"{c}__long"),
                 F.max(nbytes).alias(f"{c}__max")]
    summary = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(widths[c]).alias("width"),
                     F.coalesce(F.col(f"{c}__long"), F.lit(0)).cast("bigint").alias("too_long"),
                     F.col(f"{c}__max").cast("int").alias("max_bytes"))
            for c in cols]
    return summary.select(F.explode(F.array(*rows)).alias("x")).select(
        F.lit(table_name).alias("table_name"), "x.column_name", "x.width",
        "x.too_long", "x.max_bytes")


def violations(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Counts of NULLs in required columns and of over-wide strings, from one pass."""
    aggs = [_count_if(F.col(c).isNull()).alias(f"null:{c}")
            for c in spec.required if c in df.columns]
    aggs += [_count_if(F.octet_length(F.col(c)) > w).alias(f"width:{c}")
             for c, w in spec.widths.items() if c in df.columns]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    return {k: int(v or 0) for k, v in row.asDict().items() if v}


def enforce(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ConstraintViolation` naming each broken column, or return."""
    found = violations(df, spec)
    if found:
        detail = ", ".join(f"{k} ({v} rows)" for k, v in sorted(found.items()))
        raise ConstraintViolation(f"{spec.name}: {detail}")


GUARD_MARK = "constraint violated:"


def guarded(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The same rows, with every checked column wrapped in a guard that fails the task.

    A NULL in a required column or a string longer than its width in UTF-8
    bytes raises inside the writing job itself. The write's commit protocol
    then discards every task's output, so the table is left unchanged, and
    the input is read once instead of once for a check and once for the write.
    """
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c in spec.widths:
            col = F.when(F.octet_length(col) > spec.widths[c], F.raise_error(
                F.lit(f"{GUARD_MARK} {spec.name}.{c} longer than {spec.widths[c]} bytes"))
            ).otherwise(col)
        if c in spec.required:
            col = F.coalesce(col, F.raise_error(F.lit(f"{GUARD_MARK} {spec.name}.{c} is NULL")))
        out.append(col.alias(c))
    return df.select(*out)


def violation_from(error: Exception) -> ConstraintViolation | None:
    """The constraint violation a failed guarded write reports, if that is why it failed."""
    text = str(error)
    at = text.find(GUARD_MARK)
    if at < 0:
        return None
    detail = text[at + len(GUARD_MARK):].split("\n")[0].split(" SQLSTATE")[0]
    return ConstraintViolation(detail.strip().rstrip("."))


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row: (table_name, key_value, rows, distinct_rows).

    Rows are first grouped by their whole content (NULL equal to NULL), which
    pre-aggregates copies before the key-level shuffle.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (
        whole.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("_copies").cast("bigint").alias("rows"),
             F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )
    return per_key.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"), "rows", "distinct_rows")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
