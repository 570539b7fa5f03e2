"""Plan properties: filters and columns reach the scan, no per-row Python, no one-task shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from encore.operators import star as star_ops
from encore.plans import changes, pipeline, reports, sketches, users, warehouse
from encore.plans import star as star_jobs
from encore.session import fresh_namespace, session_conf
from encore.tables import TIME


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_build_pushes_the_play_filter_and_prunes_columns(spark, tiny):
    plan = _plan(star_jobs.build_songplays_unkeyed(spark, tiny))
    assert "EqualTo(page,NextSong)" in plan
    log_schema = [line for line in plan.splitlines()
                  if line.startswith("ReadSchema") and "useragent" in line][0]
    for unused in ("auth", "firstname", "gender", "method", "status", "registration"):
        assert f"{unused}:" not in log_schema
    assert "SinglePartition" not in plan


def test_hot_path_plans_have_no_row_at_a_time_python(spark, tiny):
    for df in (star_jobs.build_songplays_unkeyed(spark, tiny), star_jobs.build_users(spark, tiny),
               reports.session_summary(spark, tiny), users.users_level_history(spark, tiny),
               reports.co_played_songs(spark, tiny)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_small_dimension_is_broadcast_after_its_size_check(spark):
    fact = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("d"))
    dim = spark.range(7).select(F.col("id").alias("d2"), F.lit("x").alias("name"))
    # With Spark's own size-estimated broadcast off, only the checked hint can broadcast.
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), \
            session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        plan = _plan(star_ops.join_dimension(fact, dim, fact["d"] == dim["d2"]))
        assert "BroadcastHashJoin" in plan
        big = _plan(star_ops.join_dimension(fact, dim, fact["d"] == dim["d2"], max_rows=3))
        assert "BroadcastHashJoin" not in big and "SortMergeJoin" in big


def test_listener_estimates_shuffle_one_short_value_per_title(spark, tiny):
    # Buckets in columns of their own would take their full size for titles with one listener, too.
    plan = _plan(sketches.approx_listeners_per_song(spark, tiny))
    assert re.findall(r"Exchange\s*\nInput \[(\d+)\]", plan) == ["2"]


def test_an_erasure_sends_few_users_to_the_stored_rows(spark):
    table = f"{fresh_namespace(spark, 'few_users')}.log"
    changes.store_by_owner(spark.range(100), table, F.nullif("id", F.lit(5)), F.col("id") == 5)
    users = spark.range(3_000_000).where("id % 1000000 = 7").select(F.col("id").alias("owner"))  # few, out of many rows
    marked = changes.marked_rows(spark.table(table), users)
    assert "BroadcastHashJoin" in _plan(marked) and "SortMergeJoin" not in _plan(marked)
    assert sorted(r["id"] for r in marked.where("gone").collect()) == [5, 7]


def test_an_erasure_rewrites_few_stored_files_in_one_task(spark, monkeypatch):
    kept, insert = [], DataFrameWriter.insertInto

    def counted(writer, table, overwrite=None):
        kept.append(len(writer._df.inputFiles()))  # one for each task that read stored files
        insert(writer, table, overwrite)

    table = f"{fresh_namespace(spark, 'few_files')}.log"
    rows = spark.sql("SELECT nullif(id % 400, 9) AS user, nullif(id % 3, 0) AS text FROM range(800)")  # each row twice, some NULL
    changes.store_by_owner(rows.coalesce(1), table, F.col("user"), F.lit(False))
    touched = len(spark.table(table).where("owner % 2 = 0").select("part").distinct().collect())
    monkeypatch.setattr(DataFrameWriter, "insertInto", counted)
    with session_conf(spark, "spark.sql.files.minPartitionNum", "1"):  # else small tables are cut by the number of cores
        assert changes.erase(spark, table, spark.range(0, 400, 2).select(F.col("id").alias("owner"))) == (800, 400, 400)
    assert touched > 50 and len(kept) == 1 and kept[0] >= touched / 4  # opening a file counts as reading 4 MB
    left = sorted(map(str, spark.table(table).select("user", "text").collect()))
    assert left == sorted(map(str, rows.where("user IS NULL OR user % 2 = 1").collect()))


@pytest.mark.parametrize("job", [pipeline.etl_star, pipeline.write_star_layout])
def test_the_time_table_shuffles_only_its_start_times(spark, tiny, monkeypatch, job):
    shuffled, insert = [], DataFrameWriter.insertInto

    def explained(writer, table, overwrite=None):
        if table.endswith("`time`"):
            shuffled.extend(re.findall(r"Exchange\s*\nInput \[(\d+)\]", _plan(writer._df)))
        insert(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explained)
    job(spark, tiny)
    assert shuffled == ["1"]


def test_times_made_from_ordered_plays_are_the_same(spark):
    events = spark.sql("SELECT if(id % 7 = 0, 'Home', 'NextSong') AS page, nullif(1710720000000 + id % 50 * 7919000, 1710720000000) AS ts FROM range(300)")
    namespace = fresh_namespace(spark, "times")
    warehouse.create_table(spark, namespace, TIME)
    warehouse.append(star_ops.time(warehouse.in_order(events, "ts")), namespace, TIME, check=False, placed=True)
    stored = warehouse.read(spark, namespace, "time")
    assert sorted(map(str, stored.collect())) == sorted(map(str, star_ops.time(events).collect()))  # repeats and NULL, too
    assert pipeline.stored_sorted(spark, warehouse.qualified(namespace, "time"), "start_time")
