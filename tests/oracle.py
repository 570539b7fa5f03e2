"""Compare a Spark result with plain SQL over the same Parquet tables in DuckDB.

Rows are compared as multisets; decimals become floats rounded to 5 places,
dates and timestamps become ISO text, and floats compare to 9 significant
digits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = ("listen_events", "song_catalog", "log_lines", "song_files", "songplay_history")


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def assert_same(spark_rows, sql_rows) -> None:
    a, b = multiset(spark_rows), multiset(sql_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"spark={sum(a.values())} sql={sum(b.values())} "
                             f"only spark: {only_a} only sql: {only_b}")
