"""Session helpers: shared work folders and fresh catalog namespaces.

Jobs that write (staging loads, star tables, checkpoints) need a folder that
every executor can reach. A cluster names one in ``spark.checkpoint.dir``; the
helpers read it from the session and only fall back to the warehouse folder
when it is unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's intermediate and scratch tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_encore_work"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root, unique to one run."""
    return f"{work_root(spark)}/encore/{label}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(spark: SparkSession, label: str) -> str:
    """Create a new catalog database in a fresh folder and return its name."""
    name = f"encore_{label}_{uuid.uuid4().hex[:10]}"
    location = fresh_dir(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    _own_namespaces.add(name)
    return name


_own_namespaces: set[str] = set()


def made_here(namespace: str) -> bool:
    """Whether this run created the namespace, with :func:`fresh_namespace`."""
    return namespace in _own_namespaces


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
