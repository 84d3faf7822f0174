"""Exposure, reserves and attribute signals against their reference SQL; quantiles with many ties."""

from __future__ import annotations

import numpy as np
import pytest

from claimcast.operators.ranking import exact_quantiles
from claimcast.plans import actuarial as plans
from tests.helpers import assert_same, run_sql

CASES = [
    (plans.policy_exposure_months, plans.POLICY_EXPOSURE_MONTHS_SQL, ["month"]),
    (plans.claim_reserve_estimate, plans.CLAIM_RESERVE_ESTIMATE_SQL, ["admit_month"]),
    (plans.attribute_signal_report, plans.ATTRIBUTE_SIGNAL_REPORT_SQL, ["feature"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[job.__name__ for job, _, _ in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), run_sql(sql, data), keys)


@pytest.mark.parametrize("folder", ["odd_dir"])
def test_exposure_never_exceeds_policies_in_force(spark, request, folder):
    rows = plans.policy_exposure_months(spark, request.getfixturevalue(folder))
    assert rows.filter("exposure > in_force OR exposure < 0").count() == 0


def test_quantiles_with_one_value_in_most_rows(spark):
    values = {"a": [5.0] * 900 + list(range(100)), "b": [1.0, 2.0, 4.0], None: [7.0]}
    rows = spark.createDataFrame([(g, float(x)) for g, xs in values.items() for x in xs] + [("b", None)], "g string, x double")
    probs = {"low": 0.05, "mid": 0.5, "high": 0.97, "top": 1.0}
    found = {r.g: [r[name] for name in probs] for r in exact_quantiles(rows, ["g"], "x", probs).collect()}
    assert found.keys() == values.keys()
    for group, xs in values.items():
        assert found[group] == pytest.approx(np.quantile(xs, list(probs.values())))
