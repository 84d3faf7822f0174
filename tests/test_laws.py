"""Laws and brute-force checks for jobs that SQL cannot state directly."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from claimcast.operators.deliveries import merge_deliveries
from claimcast.operators.models import BoostingParams
from claimcast.plans import experience as ep
from claimcast.plans import forecasting as fp
from claimcast.sources.tables import read_claims
from tests.helpers import assert_same, run_sql


def test_merge_is_idempotent(spark, odd_dir):
    first = read_claims(spark, odd_dir)
    later = read_claims(spark, odd_dir, "claims_resent")
    once = merge_deliveries(first, later)
    twice = merge_deliveries(once, later)
    a = sorted(map(tuple, once.toPandas().astype(str).values.tolist()))
    b = sorted(map(tuple, twice.toPandas().astype(str).values.tolist()))
    assert a == b


def _seed_brute_force(values: list[float]) -> dict:
    h = np.array(values, dtype=float)
    n = len(h)

    def tail(k):
        return h[-k:]

    def std(a):
        return float(np.std(a, ddof=1))
    out = {"trend": n, "lag_1": h[-1], "lag_2": h[-2], "lag_3": h[-3],
           "lag_6": h[-6] if n >= 6 else h[-1], "lag_12": h[-12] if n >= 12 else h[-1],
           "mean_3": tail(3).mean(), "std_3": std(tail(3))}
    w6 = tail(6) if n >= 6 else tail(3)
    w12 = tail(12) if n >= 12 else tail(6)
    out.update(mean_6=w6.mean(), std_6=std(w6), mean_12=w12.mean(), std_12=std(w12))
    return out


def test_seed_features_equal_brute_force_by_plan(spark, odd_dir):
    monthly = fp.plan_monthly(spark, odd_dir).toPandas().sort_values(["plan_code", "month"], na_position="first")
    got = fp.forecast_seed_features_by_plan(spark, odd_dir).toPandas()
    checked = 0
    for plan, g in monthly.groupby("plan_code", dropna=False):
        if len(g) < 3:
            assert got[got["plan_code"].isna() if pd.isna(plan) else got["plan_code"] == plan].empty
            continue
        for t in fp.TARGETS:
            exp = _seed_brute_force(g[t].tolist())
            sel = got[(got["target"] == t) & ((got["plan_code"].isna()) if pd.isna(plan) else (got["plan_code"] == plan))]
            assert len(sel) == 1
            row = sel.iloc[0]
            last = g["month"].max()
            assert row["month"] == (last + pd.offsets.MonthBegin(1)).date() if hasattr(last, "date") else True
            for k, v in exp.items():
                assert math.isclose(row[k], v, rel_tol=1e-9, abs_tol=1e-6), (plan, t, k, row[k], v)
            checked += 1
    assert checked >= 3


def test_approx_claimants_within_five_percent(spark, small_dir):
    approx = {r["month"]: r for r in ep.approx_monthly_claimants(spark, small_dir).collect()}
    exact = {r["month"]: r for r in ep.monthly_experience(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for m, r in approx.items():
        assert r["frequency"] == exact[m]["frequency"]
        assert abs(r["claimants_approx"] - exact[m]["claimants"]) <= 0.05 * exact[m]["claimants"]


def test_approx_quantiles_are_actual_values_within_rank_error(spark, odd_dir):
    got = ep.approx_claim_amount_quantiles(spark, odd_dir).toPandas()
    claims = read_claims(spark, odd_dir).select("care_type", F.col("approved_amount").cast("double").alias("x")).toPandas()
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    for _, row in got.iterrows():
        grp = claims[claims["care_type"].isna()] if pd.isna(row["care_type"]) else claims[claims["care_type"] == row["care_type"]]
        vals = np.sort(grp["x"].dropna().to_numpy())
        n = len(vals)
        assert row["n"] == n
        for name, p in probs.items():
            v = row[name]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_log_amounts_invert_exactly(spark, odd_dir):
    df = ep.log_claim_amounts(spark, odd_dir).toPandas().dropna(subset=["log_approved"])
    back = np.expm1(df["log_approved"].to_numpy(float))
    assert np.allclose(back, df["approved_amount"].astype(float), rtol=1e-9, atol=1e-6)
    assert (df.loc[df["approved_amount"].astype(float) == 0, "log_approved"] == 0).all()


def test_forecast_file_is_ordered_by_month_then_metric(spark, small_dir):
    out = tempfile.mkdtemp(prefix="claimcast-forecast-")
    path = os.path.join(out, "forecast")
    fp.claim_forecast_submission(spark, small_dir, out_path=path, params=BoostingParams(n_trees=5))
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "id,value"
    ids = [line.split(",")[0] for line in lines[1:]]
    expected = [f"2025_{m:02d}_{k}" for m in range(8, 13)
                for k in ("Claim_Frequency", "Claim_Severity", "Total_Claim")]
    assert ids == expected
