"""Feature tables, calendars and smoothing against their reference SQL."""

from __future__ import annotations

import pytest

from claimcast.plans import forecasting as plans
from tests.helpers import assert_same, run_sql

CASES = [
    ("monthly_feature_matrix", plans.monthly_feature_matrix, plans.MONTHLY_FEATURE_MATRIX_SQL, ["month"]),
    ("series_features_by_plan", plans.series_features_by_plan, plans.SERIES_FEATURES_BY_PLAN_SQL,
     ["plan_code", "month"]),
    ("series_features_gapfree", plans.series_features_gapfree, plans.SERIES_FEATURES_GAPFREE_SQL,
     ["month"]),
    ("forecast_calendar", plans.forecast_calendar, plans.FORECAST_CALENDAR_SQL, ["month"]),
    ("holdout_split", plans.holdout_split, plans.HOLDOUT_SPLIT_SQL, ["plan_code", "month"]),
    ("seasonal_profile", plans.seasonal_profile, plans.SEASONAL_PROFILE_SQL, ["target", "month_num"]),
    ("exp_smoothing_forecast", plans.exp_smoothing_forecast, plans.EXP_SMOOTHING_FORECAST_SQL,
     ["target", "month"]),
    ("segment_exp_smoothing_forecast", plans.segment_exp_smoothing_forecast,
     plans.SEGMENT_EXP_SMOOTHING_FORECAST_SQL, ["domicile", "target", "month"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, keys):
    assert_same(job(spark, odd_dir), run_sql(sql, odd_dir), keys, rel=1e-7)
