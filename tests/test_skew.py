"""Salted joins give exactly the plain join's rows, whatever keys are hot."""

from __future__ import annotations

from encore.operators.skew import hot_keys, salted_join

from oracle import multiset


def _sides(spark):
    # Made-up rows: key "hot" holds a third of the left side; NULL and unmatched keys included.
    left = [("hot", i % 3, f"row{i}") for i in range(600)]
    left += [(f"k{i % 50}", i % 3, f"cold{i}") for i in range(1200)]
    left += [(None, 1, "nokey"), ("nomatch", 0, "alone"), ("hot", 0, "row0")]
    right = [("hot", 0, "A"), ("hot", 0, "A"), ("hot", 1, "B")]
    right += [(f"k{i}", i % 3, f"S{i}") for i in range(40)] + [(None, 1, "nullkey")]
    lt = spark.createDataFrame(left, "k string, d int, v string")
    rt = spark.createDataFrame(right, "rk string, rd int, s string")
    return lt, rt


def test_hot_keys_find_the_heavy_key(spark):
    lt, _ = _sides(spark)
    hot = {r["k"] for r in hot_keys(lt, ["k"], min_share=0.2, fraction=0.5).collect()}
    assert hot == {"hot"}


def test_salted_join_equals_plain_join(spark):
    lt, rt = _sides(spark)
    for how in ("left", "inner"):
        plain = lt.join(rt, (lt["k"] == rt["rk"]) & (lt["d"] == rt["rd"]), how)
        salted = salted_join(lt, rt, ["k", "d"], ["rk", "rd"], how=how, salts=7,
                             min_share=0.05, fraction=0.5)
        assert salted.columns == plain.columns
        assert multiset(salted.collect()) == multiset(plain.collect())
