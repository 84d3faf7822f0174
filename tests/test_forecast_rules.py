"""Hand-built series for the feature and recursion rules.

History: 14 consecutive months with x = 10, 20, ..., 140 in every target.
The stub scorer predicts 1000 * (step + 1) for every target, so the step
features of the recursion can be checked by hand.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from claimcast.operators import forecast as fc
from claimcast.operators import series as ser

TARGETS = list(ser.TARGETS)


def _history(spark, values, start=dt.date(2020, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        m = start.month - 1 + i
        month = dt.date(start.year + m // 12, m % 12 + 1, 1)
        rows.append((month, float(v), float(v), float(v)))
    return spark.createDataFrame(rows, "month date, frequency double, severity double, total_amount double")


def _stub_scorer(df):
    value = (F.col("step") + 1) * 1000.0
    return df.withColumns({f"pred_{t}": value.cast("double") for t in TARGETS})


def test_row_offset_features_fill_backward_then_forward(spark):
    hist = _history(spark, range(10, 150, 10))
    rows = {r["trend"]: r for r in ser.series_features(hist).collect()}
    first = rows[0.0]
    assert first["frequency_lag_1"] == 10
    assert first["frequency_lag_12"] == 10
    assert first["frequency_mean_3"] == 10
    assert math.isclose(first["frequency_std_3"], 7.0710678, rel_tol=1e-6)
    assert first["yoy_frequency"] == 12
    assert rows[3.0]["frequency_mean_3"] == 20 and rows[3.0]["frequency_std_3"] == 10
    assert rows[12.0]["frequency_lag_12"] == 10 and rows[12.0]["yoy_frequency"] == 12
    assert rows[13.0]["frequency_lag_12"] == 20 and rows[13.0]["yoy_frequency"] == 6


@pytest.mark.parametrize("compat", [True, False])
def test_recursion_step_features(spark, compat):
    hist = _history(spark, range(10, 150, 10))
    state = fc.history_state(hist, [], TARGETS, start=dt.date(2021, 3, 1))
    long, feats = fc.recursive_forecast(state, _stub_scorer, [], horizon=4, compat=compat,
                                        keep_step_features=True)
    by_step = {r["step"]: r for r in feats.collect()}
    expected = {
        0: dict(trend=14, lag_1=140, lag_2=130, lag_3=120, lag_6=90, lag_12=30, mean_3=130, std_3=10),
        1: dict(trend=15, lag_1=1000, lag_2=130 if compat else 140, lag_3=120 if compat else 130,
                lag_6=100, lag_12=40, mean_3=423.3333333, std_3=407.7853 if compat else 499.4330),
        2: dict(trend=16, lag_1=2000, lag_2=1000, lag_3=120 if compat else 140, lag_6=110, lag_12=50,
                mean_3=1046.6666667, std_3=760.0585 if compat else 930.8777),
        3: dict(trend=17, lag_1=3000, lag_2=2000, lag_3=1000, lag_6=120, lag_12=60, mean_3=2000,
                std_3=816.4966 if compat else 1000),
    }
    for step, exp in expected.items():
        row = by_step[step]
        assert row["trend"] == exp["trend"]
        for name, value in exp.items():
            if name == "trend":
                continue
            got = row[f"frequency_{name}"]
            assert math.isclose(got, value, rel_tol=1e-6), (step, name, got, value)
        assert row["yoy_frequency"] == 0 or not compat
    values = sorted((r["step"], r["value"]) for r in long.filter("target = 'severity'").collect())
    assert values == [(0, 1000.0), (1, 2000.0), (2, 3000.0), (3, 4000.0)]
    months = sorted(r["month"] for r in long.filter("target = 'frequency'").collect())
    assert months[0] == dt.date(2021, 3, 1) and months[-1] == dt.date(2021, 6, 1)


def test_short_history_fallbacks(spark):
    hist = _history(spark, [10, 20, 30, 40])
    state = fc.history_state(hist, [], TARGETS, start=dt.date(2020, 5, 1))
    _, feats = fc.recursive_forecast(state, _stub_scorer, [], horizon=2, compat=True,
                                     keep_step_features=True)
    rows = {r["step"]: r for r in feats.collect()}
    assert rows[0]["frequency_lag_6"] == 40 and rows[0]["frequency_mean_6"] == 30
    assert rows[1]["frequency_lag_6"] == 10 and rows[1]["frequency_mean_6"] == 220


def test_negative_predictions_are_clamped_before_feedback(spark):
    hist = _history(spark, range(10, 150, 10))
    state = fc.history_state(hist, [], TARGETS, start=dt.date(2021, 3, 1))

    def negative(df):
        return df.withColumns({f"pred_{t}": F.lit(-5.0) for t in TARGETS})

    long, feats = fc.recursive_forecast(state, negative, [], horizon=2, compat=True,
                                        keep_step_features=True)
    assert {r["value"] for r in long.collect()} == {0.0}
    step1 = feats.filter("step = 1").first()
    assert step1["frequency_lag_1"] == 0.0


def test_keyed_recursion_equals_separate_runs(spark):
    a = _history(spark, range(10, 150, 10)).withColumn("plan", F.lit("A"))
    b = _history(spark, range(5, 205, 10)).withColumn("plan", F.lit("B"))
    both = a.unionByName(b)
    state = fc.history_state(both, ["plan"], TARGETS, start=None)
    long, _ = fc.recursive_forecast(state, _stub_scorer, ["plan"], horizon=3, compat=False)
    for plan, hist in (("A", a), ("B", b)):
        alone_state = fc.history_state(hist.drop("plan"), [], TARGETS, start=None)
        alone, _ = fc.recursive_forecast(alone_state, _stub_scorer, [], horizon=3, compat=False)
        got = sorted((r["month"], r["target"], r["value"])
                     for r in long.filter(F.col("plan") == plan).collect())
        exp = sorted((r["month"], r["target"], r["value"]) for r in alone.collect())
        assert got == exp


def test_leak_free_features_ignore_later_months(spark):
    base = _history(spark, [float(10 + (i * 7) % 23) for i in range(30)])
    changed = base.withColumn("frequency", F.when(F.col("month") == dt.date(2022, 6, 1), F.lit(999.0))
                              .otherwise(F.col("frequency")))
    cut = dt.date(2022, 6, 1)
    a = {r["month"]: r for r in ser.leak_free_features(base).filter(F.col("month") <= cut).collect()}
    b = {r["month"]: r for r in ser.leak_free_features(changed).filter(F.col("month") <= cut).collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for m in a:
        ra, rb = a[m].asDict(), b[m].asDict()
        ra.pop("frequency"), rb.pop("frequency")
        assert ra == rb


def test_gap_months_enter_leak_free_series_as_zero(spark):
    hist = _history(spark, range(1, 21)).filter(F.col("month") != dt.date(2020, 6, 1))
    full = ser.calendar_complete(hist)
    row = full.filter(F.col("month") == dt.date(2020, 6, 1)).first()
    assert row is not None and row["frequency"] == 0.0
    assert full.count() == 20
