"""Model invariants: importances, ridge closed form, forecast shapes and laws.

Boosted models use 10 trees here to keep the suite fast; the jobs default to
200.  The checks are invariants that hold for any tree count.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimcast.operators import models as ml
from claimcast.plans import forecasting as fp
from claimcast.plans import policies as pp
from claimcast.session import scratch_path
from claimcast.sources.tables import read_claims, read_policies

FAST = ml.BoostingParams(n_trees=10)
FAST_FOREST = ml.ForestParams(n_trees=10)


def test_importances_are_ranked_and_sum_to_one(spark, small_dir):
    imp = fp.claim_model_training(spark, small_dir, params=FAST).toPandas()
    assert len(imp) == 120
    for target, g in imp.groupby("target"):
        assert (g["importance"] >= 0).all()
        assert math.isclose(g["importance"].sum(), 1.0, rel_tol=1e-9) or g["importance"].sum() == 0
        ordered = g.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, 41))
        keys = list(zip(-ordered["importance"], ordered["feature"]))
        assert keys == sorted(keys)
    top = fp.top_features(spark, small_dir, params=FAST).toPandas()
    assert len(top) == 15 and set(top["rank"]) == {1, 2, 3, 4, 5}


def test_boosted_fits_do_not_carry_the_feature_plan(spark, small_dir, monkeypatch):
    plans = []

    def note(frame, targets, make):
        plans.append(frame._jdf.queryExecution().toString())
        return {}

    monkeypatch.setattr(ml, "_fit_each", note)
    monkeypatch.setattr(ml, "_STORE", {})
    fp.boosted_models(fp.portfolio_history(spark, small_dir), FAST)
    assert len(plans) == 1 and "Window" not in plans[0]


def test_submission_ids_signs_and_rounding(spark, small_dir):
    sub = fp.claim_forecast_submission(spark, small_dir, params=FAST).toPandas()
    months = ["2025_08", "2025_09", "2025_10", "2025_11", "2025_12"]
    names = ["Claim_Frequency", "Claim_Severity", "Total_Claim"]
    assert sorted(sub["id"]) == sorted(f"{m}_{n}" for m in months for n in names)
    assert (sub["value"] >= 0).all()
    assert all(math.isclose(v * 100, round(v * 100), abs_tol=1e-6) for v in sub["value"])


def test_rounding_is_half_to_even(spark):
    from claimcast.functions.columns import round_half_even
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.38, 2.5]


def test_report_has_six_actual_and_five_forecast_months(spark, small_dir):
    rep = fp.claim_forecast_report(spark, small_dir, params=FAST).toPandas()
    assert len(rep) == 11
    assert rep["is_forecast"].sum() == 5
    assert (rep[["frequency", "severity", "total_amount"]] >= 0).all().all()


def test_coherent_total_is_product(spark, small_dir):
    df = fp.coherent_total_forecast(spark, small_dir, params=FAST).toPandas()
    assert len(df) == 5
    assert np.allclose(df["total"], df["frequency"] * df["severity"], rtol=1e-12)


def test_forest_forecast_stays_within_training_range(spark, small_dir):
    df = fp.random_forest_claim_forecast(spark, small_dir, params=FAST_FOREST).toPandas()
    assert len(df) == 15
    monthly = fp.portfolio_monthly(spark, small_dir).toPandas()
    for t, g in df.groupby("target"):
        assert (g["value"] >= 0).all() and (g["value"] <= monthly[t].max() + 1e-9).all()


def test_ensemble_lies_between_members(spark, small_dir):
    df = fp.ensemble_claim_forecast(spark, small_dir, boosting=FAST, forest=FAST_FOREST).toPandas()
    assert len(df) == 15
    lo = np.minimum(df["boosted"], df["forest"]) - 1e-9
    hi = np.maximum(df["boosted"], df["forest"]) + 1e-9
    assert ((df["value"] >= lo) & (df["value"] <= hi)).all()
    with pytest.raises(ValueError):
        fp.ensemble_claim_forecast(spark, small_dir, 0.7, 0.7, FAST, FAST_FOREST)


def test_backtests_report_every_target(spark, small_dir):
    err = fp.forecast_backtest_errors(spark, small_dir, params=FAST).toPandas()
    assert sorted(err["target"]) == ["frequency", "severity", "total_amount"]
    assert (err["n"] == 5).all() and (err["zero_actuals"] == 0).all()
    assert (err["rmse"] >= err["mae"] - 1e-9).all()
    cmp_ = fp.model_comparison_backtest(spark, small_dir, params=FAST).toPandas()
    assert len(cmp_) == 9 and set(cmp_["model"]) == {"boosted", "ridge", "exp_smoothing"}


def _ridge_closed_form(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return np.concatenate([[y.mean() - x.mean(axis=0) @ w], w])


def test_ridge_policy_model_equals_closed_form(spark, odd_dir):
    got = pp.ridge_policy_cost_model(spark, odd_dir).toPandas().set_index("term")["coefficient"]
    rows = pp.policy_cost_training_rows(read_policies(spark, odd_dir), read_claims(spark, odd_dir)).toPandas()
    x = rows[pp.RIDGE_FEATURES].to_numpy(float)
    want = _ridge_closed_form(x, rows["y"].to_numpy(float), 1.0)
    terms = ["intercept", *pp.RIDGE_FEATURES]
    assert np.allclose([got[t] for t in terms], want, rtol=1e-6, atol=1e-3)


def _exact_ridge(x: list[list[float]], y: list[float], alpha: int) -> list[float]:
    """Intercept and weights from the normal equations in rational numbers."""
    rows = [[Fraction(1), *map(Fraction, r)] for r in x]
    n = len(rows[0])
    system = [[sum(r[i] * r[j] for r in rows) + (alpha if i == j > 0 else 0) for j in range(n)]
              + [sum(r[i] * Fraction(v) for r, v in zip(rows, y))] for i in range(n)]
    for i in range(n):
        pivot = next(k for k in range(i, n) if system[k][i])
        system[i], system[pivot] = system[pivot], system[i]
        system[i] = [v / system[i][i] for v in system[i]]
        for k in range(n):
            if k != i and system[k][i]:
                system[k] = [a - system[k][i] * b for a, b in zip(system[k], system[i])]
    return [float(r[-1]) for r in system]


def test_ridge_on_monthly_features_is_the_exact_minimiser(spark, small_dir):
    train = fp.series_features_gapfree(spark, small_dir).cache()
    rows = train.toPandas()
    x = rows[list(fp.FEATURES)].to_numpy(float)
    models = ml.fit_ridge(train, fp.FEATURES)
    for target in ("frequency", "severity", "total_amount"):
        want = _exact_ridge(x.tolist(), rows[target].astype(float).tolist(), 1)
        fitted = models[target].intercept + x @ models[target].coefficients.toArray()
        assert np.allclose(fitted, want[0] + x @ np.array(want[1:]), rtol=1e-8)


def test_models_follow_changed_rows_at_the_same_path(spark, tmp_path):
    path = str(tmp_path / "train")
    spark.createDataFrame([(float(i), 2.0 * i) for i in range(9)], "x double, y double").write.parquet(path)
    first = ml.fit_ridge(spark.read.parquet(path), ["x"], ["y"], ml.RidgeParams(0.0))["y"]
    spark.createDataFrame([(float(i), 5.0 * i) for i in range(9)], "x double, y double").write.mode("overwrite").parquet(path)
    second = ml.fit_ridge(spark.read.parquet(path), ["x"], ["y"], ml.RidgeParams(0.0))["y"]
    assert np.allclose([first.coefficients[0], second.coefficients[0]], [2, 5])


def test_ridge_forecast_shape_and_sign(spark, small_dir):
    df = fp.ridge_claim_forecast(spark, small_dir).toPandas()
    assert len(df) == 15 and (df["value"] >= 0).all()


def test_segment_forecast_covers_long_series(spark, small_dir):
    df = fp.segment_claim_forecast(spark, small_dir, params=FAST)
    plans = fp.plan_monthly(spark, small_dir).groupBy("plan_code").agg(
        F.min("month").alias("lo"), F.max("month").alias("hi")).toPandas()
    long_enough = {p for p, lo, hi in plans.itertuples(index=False)
                   if (hi.year - lo.year) * 12 + hi.month - lo.month + 1 >= 14}
    got = df.toPandas()
    assert set(got["plan_code"]) == long_enough
    assert len(got) == 15 * len(long_enough) and (got["value"] >= 0).all()


def test_scoring_jobs_use_saved_models(spark, small_dir):
    path = scratch_path(spark, "saved-models")
    fp.claim_model_training(spark, small_dir, FAST, path)
    loaded = fp.boosted_claim_scoring(spark, small_dir, model_path=path).orderBy("month").collect()
    assert loaded == fp.boosted_claim_scoring(spark, small_dir, FAST).orderBy("month").collect()
    assert all(r.pred_frequency >= 0 for r in loaded)


def test_monitoring_predicts_months_after_the_cutoff(spark, small_dir):
    rows = fp.saved_model_monitoring(spark, small_dir, params=FAST).collect()
    assert len(rows) == 3 * len({r.month for r in rows}) > 0
    assert min(r.month for r in rows) == dt.date(2025, 1, 1)
    for r in rows:
        assert r.predicted >= 0 and r.error == pytest.approx(abs(r.actual - r.predicted) / r.actual)
