"""The hot-key join equals the plain join, including null and unmatched keys."""

from __future__ import annotations

import pytest

from claimcast.operators.skew import hot_keys, skew_safe_join


@pytest.fixture(scope="module")
def frames(spark):
    # One key holds a third of the fact rows; some keys are null or unmatched.
    fact = [("HOT", i) for i in range(300)] + [(f"K{i % 40}", i) for i in range(600)]
    fact += [(None, 1000 + i) for i in range(100)] + [("MISSING", 2000)]
    dim = [(f"K{i}", f"attr{i}") for i in range(30)] + [("HOT", "group"), ("EXTRA", "x")]
    return (spark.createDataFrame(fact, "k string, v int"),
            spark.createDataFrame(dim, "k string, a string"))


def test_hot_keys_are_bounded_and_found(frames):
    fact, _ = frames
    hot = [r["k"] for r in hot_keys(fact, "k", max_hot=10).collect()]
    assert "HOT" in hot and len(hot) <= 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(frames, how):
    fact, dim = frames
    got = sorted(map(repr, skew_safe_join(fact, dim, "k", how, max_hot=10).collect()))
    want = sorted(map(repr, fact.join(dim, "k", how).collect()))
    assert got == want


@pytest.mark.parametrize("key, rows", [("HOT", 300), (None, 100)])
def test_hot_key_rows_spread_over_partitions(spark, frames, key, rows):
    fact, dim = frames
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.enabled")}
    # Force the shuffle join, whose partitions show where each key's rows go.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = skew_safe_join(fact, dim, "k", "left", max_hot=10, salts=8)
        sizes = joined.rdd.mapPartitions(
            lambda part: [sum(1 for r in part if r["k"] == key)]).collect()
        plain = fact.join(dim, "k", "left").rdd.mapPartitions(
            lambda part: [sum(1 for r in part if r["k"] == key)]).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == sum(plain) == rows
    assert sum(1 for n in plain if n) == 1
    assert sum(1 for n in sizes if n) > 1
    assert max(sizes) < rows
