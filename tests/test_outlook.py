"""Ranges around forecasts and reserves, and levels that add up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimcast.operators import forecast, ranges
from claimcast.operators.series import TARGETS
from claimcast.plans import actuarial, outlook


def _months(spark, values):
    rows = [(dt.date(2020 + i // 12, i % 12 + 1, 1), float(v), float(v) / 2, 3.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "month date, frequency double, severity double, total_amount double")


def test_intervals(spark, small_dir):
    rows = outlook.forecast_intervals(spark, small_dir).toPandas()
    assert len(rows) == 15 and (rows.low <= rows.high).all() and (rows.low >= 0).all()
    assert sorted(rows.errors_used) == sorted([43 - 23 - h for h in range(1, 6)] * 3)
    assert sorted(set(rows.month)) == [dt.date(2025, m, 1) for m in range(8, 13)]


def test_later_months_never_change_a_past_forecast(spark):
    values = np.random.default_rng(1).integers(50, 90, 40)
    changed = np.concatenate([values[:30], values[30:] * 9])
    one, two = (ranges.past_forecasts(_months(spark, v)).filter("known <= 30").select("target", "known", "horizon", "value") for v in (values, changed))
    assert one.count() == 3 * 7 * 5 and one.exceptAll(two).count() == 0
    assert ranges.past_forecasts(_months(spark, values[:23])).count() == 0
    short = ranges.forecast_ranges(ranges.past_forecasts(_months(spark, values[:24]))).collect()
    assert len(short) == 15 and all(r.errors_used == 0 and r.low is None for r in short)


def test_a_regular_series_is_continued(spark):
    season = 100 + 20 * np.sin(2 * np.pi * np.arange(60) / 12)
    found = ranges.forecast_ranges(ranges.past_forecasts(_months(spark, season[:55]))).filter("target = 'frequency'").toPandas().sort_values("month")
    assert np.allclose(found.value, season[55:], rtol=0.05)


def test_history_reaches_as_far_as_the_windows(spark):
    values = list(range(1, 31))
    state = forecast.history_state(_months(spark, values), lags=(1, 24), windows=(3, 24))
    for compat in (True, False):
        row = forecast.step_features(state, 0, compat, lags=(1, 24), windows=(3, 24)).first()
        assert (row.frequency_lag_24, row.frequency_mean_24, row.frequency_mean_3) == (7, np.mean(values[-24:]), 29)
    assert all(len(forecast.history_state(_months(spark, values)).first()[f"h_{t}"]) == 13 for t in TARGETS)


def test_levels_add_up_with_the_least_change(spark):
    rng = np.random.default_rng(5)
    parts = [("a", "x"), ("a", None), ("b", "x"), (None, "y"), ("c", "z")]
    names = [("total", None, None), *(("plan", p, None) for p in ("a", "b", None, "c")), *(("segment", *p) for p in parts)]
    bases = rng.uniform(1, 9, len(names))
    rows = [(*name, t, float(b)) for t, values in (("n", bases), ("zero", np.where(np.arange(len(names)) == 1, 0.0, bases))) for name, b in zip(names, values, strict=True)]
    found = ranges.reconcile(spark.createDataFrame(rows, "level string, plan_code string, domicile string, target string, base double")).collect()
    value = {r[:4]: r.value for r in found}
    # Values are sums of segments; a weighted least-squares fit finds the nearest ones.
    sums = np.array([[level == "total" or plan == p and (level == "plan" or domicile == d) for p, d in parts] for level, plan, domicile in names], float)
    weight = 1 / np.sqrt(bases)
    nearest = sums @ np.linalg.lstsq(sums * weight[:, None], bases * weight, rcond=None)[0]
    assert [value[(*name, "n")] for name in names] == pytest.approx(nearest)
    assert value["plan", "a", None, "zero"] == value["segment", "a", "x", "zero"] == 0
    assert value["total", None, None, "zero"] == pytest.approx(sum(value[(*name, "zero")] for name in names[1:5]))


def test_reconciled_forecasts(spark, odd_dir):
    rows = outlook.reconciled_forecasts(spark, odd_dir)
    sums = rows.groupBy("target", "month", "level").agg(F.sum("value").alias("value")).toPandas()
    for _, group in sums.groupby(["target", "month"]):
        assert len(group) == 3 and np.ptp(group.value) <= 1e-9 * group.value.max()
    assert rows.filter("value < 0 OR base < 0 OR value IS NULL").count() == 0
    assert rows.count() == rows.select("level", "plan_code", "domicile", "target", "month").distinct().count()


def test_reserve_range(spark, small_dir):
    one, two = (outlook.reserve_range(spark, small_dir).toPandas().sort_values("admit_month").reset_index(drop=True) for _ in range(2))
    pd.testing.assert_frame_equal(one, two)
    whole = one[one.admit_month.isna()].iloc[0]
    assert whole["mean"] == pytest.approx(whole.reserve, rel=0.05) and (one.low <= one.high).all()
    plain = actuarial.claim_reserve_estimate(spark, small_dir).toPandas()
    joined = one.merge(plain, on="admit_month")
    assert len(joined) == len(plain) == len(one) - 1 and np.allclose(joined.reserve_x, joined.reserve_y, atol=1e-3)
