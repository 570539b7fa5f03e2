"""The warehouse as catalog tables: namespaces, checked appends and layout.

A namespace is a catalog database in a folder the cluster shares. Tables are
Parquet; the fact and songs tables are bucketed on their distribution key and
sorted on their sort key inside each bucket, the other dimensions are stored
as range-partitioned, sorted files so Parquet min/max statistics skip blocks.

Every write is checked as it runs: NOT NULL and byte-width guards sit in the
written columns, so a violating row fails the writing job, whose commit
protocol then discards all of its output and leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.quality import guarded, violation_from
from encore.session import fresh_dir, made_here, shuffle_partitions
from encore.tables import ALL_TABLES, TableSpec



def qualified(namespace: str, table: str) -> str:
    return f"{namespace}.`{table}`"


def _bucketing(spec: TableSpec, buckets: int) -> str:
    if not spec.bucket_by:
        return ""
    sort = f" SORTED BY (`{spec.sort_by}`)" if spec.sort_by else ""
    return f" CLUSTERED BY (`{spec.bucket_by}`){sort} INTO {buckets} BUCKETS"


def stored_buckets(spark: SparkSession, table: str) -> int:
    """Into how many buckets a table is cut; it keeps that number, so every write follows it."""
    return int(_describe(spark, table, "Num Buckets") or shuffle_partitions(spark))


def create_table(spark: SparkSession, namespace: str, spec: TableSpec,
                 buckets: int | None = None, name: str | None = None, location: str | None = None) -> None:
    """CREATE TABLE with the spec's columns and, when declared, its bucketing and place.

    A bucketed table gets ``buckets`` buckets, or as many as the session has shuffle partitions.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(namespace, name or spec.name)} "
        f"({spec.ddl()}) USING parquet{_bucketing(spec, buckets or shuffle_partitions(spark))}" + (f" LOCATION '{location}'" if location else "")
    )


def table_location(spark: SparkSession, table: str) -> str:
    return _describe(spark, table, "Location")


def _describe(spark: SparkSession, table: str, field: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == field).select("data_type").collect()
    return rows[0][0] if rows else ""


def publish(spark: SparkSession, source: str, live: str, tables: Sequence[TableSpec]) -> None:
    """Point each live table at the files of the same table in ``source`` (metadata only).

    Nothing is deleted: a live table this library created (external) loses
    only its catalog entry, and any other live table is renamed aside with
    a ``_replaced_<id>`` suffix, its files untouched.
    """
    import uuid

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {live}")
    for spec in tables:
        location = table_location(spark, qualified(source, spec.name))
        target = qualified(live, spec.name)
        if spark.catalog.tableExists(f"{live}.{spec.name}"):
            if _describe(spark, target, "Type").upper() == "EXTERNAL":
                spark.sql(f"DROP TABLE {target}")
            else:
                aside = f"{spec.name}_replaced_{uuid.uuid4().hex[:8]}"
                spark.sql(f"ALTER TABLE {target} RENAME TO {live}.`{aside}`")
        layout = _bucketing(spec, stored_buckets(spark, qualified(source, spec.name)))
        spark.sql(f"CREATE TABLE {target} ({spec.ddl()}) USING parquet{layout} "
                  f"LOCATION '{location}'")


def reset(spark: SparkSession, namespace: str, tables: Sequence[TableSpec] = ALL_TABLES,
          buckets: int | None = None) -> None:
    """Make every table of ``namespace`` empty, with its declared columns and layout.

    The empty tables are created in a fresh namespace and published into
    ``namespace``, so no existing data is deleted (see :func:`publish`).
    """
    from encore.session import fresh_namespace

    fresh = fresh_namespace(spark, "reset")
    for spec in tables:
        create_table(spark, fresh, spec, buckets)
    publish(spark, fresh, namespace, tables)


def set_up(spark: SparkSession, namespace: str, tables: Sequence[TableSpec] = ALL_TABLES,
           buckets: int | None = None) -> None:
    """Drop ``namespace`` with everything in it and create the declared tables anew, empty.

    A namespace that this run made goes with its files. Of any other one, only
    catalog entries are dropped, so it may hold views and external tables; a table
    that owns its files stops the set-up before anything is dropped, because those
    files are not this run's to delete.
    """
    if spark.catalog.databaseExists(namespace):
        if made_here(namespace):
            spark.sql(f"DROP DATABASE {namespace} CASCADE")
        else:
            held = [t for t in spark.catalog.listTables(namespace) if not t.isTemporary]
            owning = sorted(t.name for t in held if t.tableType == "MANAGED")
            if owning:
                raise ValueError(f"{namespace} holds tables with files of their own: {', '.join(owning)}; drop them first")
            for table in held:
                spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {qualified(namespace, table.name)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{fresh_dir(spark, 'warehouse')}'")
    for spec in tables:
        if made_here(namespace):
            create_table(spark, namespace, spec, buckets)
        else:  # external, so that the next set-up can drop it
            create_table(spark, namespace, spec, buckets, location=fresh_dir(spark, spec.name))


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def in_order(df: DataFrame, column: str) -> DataFrame:
    """The rows in ranges of ``column``, one for each partition and sorted within it."""
    return df.repartitionByRange(shuffle_partitions(df.sparkSession), F.col(column)).sortWithinPartitions(column)


def laid_out(df: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    """Rows arranged for the spec's layout before the write.

    Bucketed tables are hash-partitioned into exactly ``buckets`` partitions
    on the bucket key, with the same hash the bucketed writer uses, so each
    task writes one whole bucket file (the writer sorts it on the sort key).
    Other sorted tables are range-partitioned and sorted so each file covers
    one key range in order.
    """
    if spec.bucket_by:
        return df.repartition(buckets, F.col(spec.bucket_by))
    if spec.sort_by:
        return in_order(df, spec.sort_by)
    return df


def append(df: DataFrame, namespace: str, spec: TableSpec, check: bool = True,
           name: str | None = None, placed: bool = False) -> None:
    """Append by column position (INSERT INTO t SELECT ...), checked first.

    ``placed`` rows are written as they lie: they were made from rows :func:`in_order`,
    so that only the columns they are made from had to be shuffled.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name} has {len(spec.columns)} columns, the result has {len(df.columns)}")
    typed = df.select(*[F.col(f"`{c}`").cast(t).alias(n)
                        for c, (n, t) in zip(df.columns, spec.columns)])
    if check:
        typed = guarded(typed, spec)
    table = qualified(namespace, name or spec.name)
    rows = typed if placed else laid_out(typed, spec, stored_buckets(df.sparkSession, table))
    try:
        rows.write.insertInto(table)
    except Exception as error:
        violation = violation_from(error)
        if violation is None:
            raise
        raise violation from None


def append_by_position(df: DataFrame, table: str) -> None:
    """Append to an existing table: the i-th column fills the i-th table column.

    Values are cast with the session's strict (ANSI) rules, so a value that
    does not fit fails the job before its commit and nothing is written.
    """
    target = df.sparkSession.table(table)
    if len(df.columns) != len(target.columns):
        raise ValueError(f"{table} has {len(target.columns)} columns, the result has {len(df.columns)}")
    cast = df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, target.schema.fields)])
    cast.write.insertInto(table)


def append_by_name(df: DataFrame, namespace: str, spec: TableSpec, columns: Sequence[str],
                   first_key: int | None = None) -> None:
    """INSERT INTO t (c1, ..., ck) SELECT ...: named columns, the generated key filled here."""
    from encore.functions.keys import with_surrogate_key

    named = df.toDF(*columns)
    if spec.generated_key and spec.generated_key not in columns:
        start = first_key if first_key is not None else max_key(namespace, spec, df.sparkSession) + 1
        named = with_surrogate_key(named, spec.generated_key, list(columns), start=start)
    missing = [F.lit(None).cast(t).alias(c) for c, t in spec.columns if c not in named.columns]
    full = named.select(*named.columns, *missing).select(*spec.names)
    append(full, namespace, spec)


def max_key(namespace: str, spec: TableSpec, spark: SparkSession) -> int:
    """The largest stored generated key, 0 for an empty table."""
    row = spark.table(qualified(namespace, spec.name)).agg(F.max(spec.generated_key)).first()
    return int(row[0] or 0)


def read(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(qualified(namespace, table))


def row_counts(spark: SparkSession, namespace: str, names: Sequence[str]) -> dict[str, int]:
    return {n: (read(spark, namespace, n).count() if table_exists(spark, namespace, n) else 0)
            for n in names}


KEY_BUCKET = "_bucket"


def key_bucket(key: str, buckets: int):
    """The hash bucket of a key column: which partition of a keyed table holds it."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def create_keyed_table(spark: SparkSession, table: str, columns_ddl: str) -> None:
    """A Parquet table partitioned by key bucket, so a merge rewrites only the buckets it touches."""
    from encore.session import fresh_dir

    location = fresh_dir(spark, "keyed")
    spark.sql(f"CREATE TABLE {table} ({columns_ddl}, {KEY_BUCKET} int) USING parquet "
              f"PARTITIONED BY ({KEY_BUCKET}) LOCATION '{location}'")


def merge_keyed(spark: SparkSession, table: str, batch: DataFrame, merge, key: str,
                buckets: int = 64) -> None:
    """Merge ``batch`` into a keyed table, rewriting only the key buckets the batch touches.

    ``merge(current, batch)`` gets the stored rows of the touched buckets and
    returns their new contents. The result is checkpointed to the shared
    checkpoint folder (a table cannot be read and overwritten by one job)
    and then replaces exactly those bucket partitions (dynamic partition
    overwrite); untouched buckets are not read or written. Each bucket is
    replaced whole, and because both merges here are idempotent a merge
    interrupted during its commit is repaired by running it again.
    """
    from encore.session import work_root

    work_root(spark)
    incoming = batch.withColumn(KEY_BUCKET, key_bucket(key, buckets))
    # At most ``buckets`` rows: a bounded table, safe to broadcast.
    touched = F.broadcast(incoming.select(KEY_BUCKET).distinct())
    stored = spark.table(table)
    current = stored.join(touched, KEY_BUCKET, "left_semi").drop(KEY_BUCKET)
    merged = merge(current, batch).withColumn(KEY_BUCKET, key_bucket(key, buckets)).checkpoint()
    from encore.session import session_conf

    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        merged.select(*stored.columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
