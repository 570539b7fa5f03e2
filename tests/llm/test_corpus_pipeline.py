"""The stages of the corpus pipeline, each on its own, over rows made up for these tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from test_text_operators import text

NAMES = ["target", "threshold", "key", "size", "copies", "_key", "found", "doc", "grp", "component"]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Forty clean documents, a near copy of one, one with a benchmark item, one without letters, and a NULL text."""
    rows = [(i, text(i, 60), "en", f"s{i % 2}") for i in range(40)]
    rows += [(50, text(3, 60) + " more", "en", "s0"), (51, text(51, 30) + " " + text(900, 20), "en", "s1"), (52, "12 34", "en", "s0"), (53, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES}).write.parquet(f"{scratch}/stages/documents.parquet")
    spark.createDataFrame([(1, text(900, 20))], "item_id long, text string").write.parquet(f"{scratch}/stages/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/stages/labels.parquet")
    return f"{scratch}/stages"


@pytest.mark.parametrize("name, lost", [("language", [{52, 53}]), ("quality", None), ("near-duplicates", [{3}, {50}]), ("benchmarks", [{51}])])
def test_stage_drops_what_it_should_and_keeps_all_columns(spark, folder, name, lost):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = got.collect()
    assert got.columns == docs.columns and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in NAMES)
    if lost is None:  # a random draw, which always leaves out texts without words
        assert 53 not in {r.doc_id for r in rows} and len(rows) >= 30
    else:
        assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in rows} in lost


def test_mix_repeats_documents_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.mixed_sources(spark, docs, folder)
    rows = got.collect()
    assert got.columns == [*docs.columns, "copy"] and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in NAMES)
    assert all(sorted(r.copy for r in rows if r.doc_id == i) == list(range(1, n + 1)) for i, n in Counter(r.doc_id for r in rows).items())


def test_stages_accept_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
