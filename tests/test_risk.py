"""Prices, tails, episodes and claim versions: reference SQL, brute force, and laws."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimcast.operators import pricing, timelines
from claimcast.plans import risk
from claimcast.sources.tables import read_claims, read_policies
from tests.helpers import assert_same, run_sql

CASES = [
    (risk.claim_episodes, risk.CLAIM_EPISODES_SQL, ["policy_id", "episode_start"]),
    (risk.claim_state_as_of, risk.CLAIM_STATE_AS_OF_SQL, ["claim_id", "valid_from"]),
    (risk.time_to_first_claim, risk.TIME_TO_FIRST_CLAIM_SQL, ["plan_code", "day"]),
    (risk.large_claim_tail, risk.LARGE_CLAIM_TAIL_SQL, ["care_type"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[job.__name__ for job, _, _ in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), run_sql(sql, data), keys)


def test_margins_agree_within_every_level(spark, small_dir, odd_dir):
    for folder in (odd_dir, small_dir):
        rows = risk.segment_risk_premium(spark, folder).toPandas()
        assert rows.exposure.min() > 0 and not rows.duplicated(pricing.SEGMENT_COLUMNS).any()
        rows["amount"] = rows.amount.astype(float)
        for column in pricing.SEGMENT_COLUMNS:
            sums = rows.groupby(column, dropna=False)[["claims", "expected_claims", "amount", "expected_amount"]].sum()
            assert np.allclose(sums.expected_claims, sums.claims, rtol=1e-9) and np.allclose(sums.expected_amount, sums.amount, rtol=1e-9)
        # A product of one factor per level has no interaction left in its logarithm.
        rate = (rows.expected_claims / rows.exposure).to_numpy()
        place = {tuple(map(str, key)): i for i, key in enumerate(rows[pricing.SEGMENT_COLUMNS].itertuples(index=False, name=None))}
        for (a, b, band), (c, d, other) in itertools.combinations(place, 2):
            crossed = place.get((a, d, band)), place.get((c, b, other))
            if None not in crossed and band == other:
                assert rate[place[a, b, band]] * rate[place[c, d, band]] == pytest.approx(rate[crossed[0]] * rate[crossed[1]], rel=1e-6, abs=1e-12)


def test_later_claims_change_only_the_outcome(spark, small_dir):
    policies, claims = read_policies(spark, small_dir), read_claims(spark, small_dir)
    cutoff = dt.date(2024, 8, 1)
    known = {r.policy_id: r for r in pricing.policy_risk(policies, claims, cutoff).collect()}
    changed = claims.withColumn("approved_amount", F.when(F.col("admit_ts") < F.lit(cutoff), F.col("approved_amount")).otherwise(F.lit(1).cast("decimal(18,2)")))
    again = {r.policy_id: r for r in pricing.policy_risk(policies, changed, cutoff).collect()}
    assert {i: r.risk_rank for i, r in known.items()} == {i: r.risk_rank for i, r in again.items()}
    assert len(known) == policies.select("policy_id").distinct().count() and sorted(r.risk_rank for r in known.values()) == list(range(1, len(known) + 1))
    assert all(r.predicted_cost == pytest.approx(again[i].predicted_cost) for i, r in known.items())
    first = sum(r.actual_cost for r in known.values() if r.risk_rank <= len(known) / 10)
    assert first > sum(r.actual_cost for r in known.values()) / 10
    ranked = sorted(known.values(), key=lambda r: r.risk_rank)
    assert ranked == sorted(ranked, key=lambda r: (-r.predicted_cost, r.policy_id))


def test_tail_of_a_known_power_law(spark):
    amounts = 1000 * (1 - np.random.default_rng(3).random(60_000)) ** (-1 / 2.5)
    claims = spark.createDataFrame([(i, "IP", float(a)) for i, a in enumerate(amounts)], "claim_id long, care_type string, amount double").select(
        "claim_id", "care_type", F.col("amount").cast("decimal(18,2)").alias("approved_amount"))
    for row in pricing.large_claim_tail(claims).collect():
        assert row.tail_index == pytest.approx(2.5, rel=0.12)
        assert row.one_in_10000 == pytest.approx(1000 * 10_000 ** (1 / 2.5), rel=0.3)


def test_equal_amounts_have_no_tail(spark):
    claims = spark.range(300).select("id", F.lit(None).cast("string").alias("care_type"), F.lit(5).cast("decimal(18,2)").alias("approved_amount"))
    rows = pricing.large_claim_tail(claims).collect()
    assert {(r.care_type, r.n, r.threshold, r.tail_index, r.mean_excess, r.one_in_1000) for r in rows} == {(None, 300, 5.0, None, 0.0, None), ("ALL", 300, 5.0, None, 0.0, None)}


def test_amounts_of_one_group_stay_spread_over_tasks(spark):
    amounts = spark.range(0, 4000, 1, 4).select(F.lit(True).alias("whole"), F.lit("ALL").alias("care_type"), F.col("id").cast("double").alias("amount"))
    groups = spark.range(1).select(F.lit(True).alias("g_whole"), F.lit("ALL").alias("g_type"), F.lit(7).alias("k"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        held = pricing.with_group_values(amounts, groups).groupBy(F.spark_partition_id().alias("part")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [r["count"] for r in held] == [1000] * 4


def test_any_past_state_holds_each_claim_once(spark, odd_dir):
    claims, later = read_claims(spark, odd_dir), read_claims(spark, odd_dir, "claims_resent")
    versions = timelines.claim_versions(claims, later).cache()
    for moment in (dt.datetime(2023, 6, 1), dt.datetime(2025, 7, 1, 12), dt.datetime(2030, 1, 1)):
        known = timelines.claims_known_at(versions, moment)
        submitted = claims.unionByName(later).filter(F.col("submitted_ts") <= F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))
        assert known.count() == known.select("claim_id").distinct().count() == submitted.select("claim_id").distinct().count()
    current = timelines.claim_versions(claims.unionByName(claims), later.unionByName(later))
    assert current.exceptAll(versions).count() == versions.exceptAll(current).count() == 0
