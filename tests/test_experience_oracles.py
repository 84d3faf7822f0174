"""Experience reports against their reference SQL, on the odd table set
(nulls, repeated rows, repeated keys) and on sf0.01."""

from __future__ import annotations

import pytest

from claimcast.plans import experience as plans
from tests.helpers import assert_same, run_sql

CASES = [
    ("monthly_experience", plans.monthly_experience, plans.MONTHLY_EXPERIENCE_SQL, ["month"]),
    ("monthly_experience_by_plan", plans.monthly_experience_by_plan,
     plans.MONTHLY_EXPERIENCE_BY_PLAN_SQL, ["plan_code", "month"]),
    ("monthly_experience_by_domicile_gapfree", plans.monthly_experience_by_domicile_gapfree,
     plans.MONTHLY_EXPERIENCE_BY_DOMICILE_GAPFREE_SQL, ["domicile", "month"]),
    ("monthly_experience_by_care_type", plans.monthly_experience_by_care_type,
     plans.MONTHLY_EXPERIENCE_BY_CARE_TYPE_SQL, ["care_type", "month"]),
    ("monthly_experience_by_settlement", plans.monthly_experience_by_settlement,
     plans.MONTHLY_EXPERIENCE_BY_SETTLEMENT_SQL, ["settlement", "month"]),
    ("diagnosis_category_monthly", plans.diagnosis_category_monthly,
     plans.DIAGNOSIS_CATEGORY_MONTHLY_SQL, ["category", "month"]),
    ("monthly_claim_mix", plans.monthly_claim_mix, plans.MONTHLY_CLAIM_MIX_SQL, ["month"]),
    ("payment_lag_by_month", plans.payment_lag_by_month, plans.PAYMENT_LAG_BY_MONTH_SQL, ["month"]),
    ("dataset_summary", plans.dataset_summary, plans.DATASET_SUMMARY_SQL, None),
    ("policy_experience", plans.policy_experience, plans.POLICY_EXPERIENCE_SQL, ["policy_id"]),
    ("top_diagnosis_categories", plans.top_diagnosis_categories,
     plans.TOP_DIAGNOSIS_CATEGORIES_SQL, ["claim_year", "rank"]),
    ("coverage_region_experience", plans.coverage_region_experience,
     plans.COVERAGE_REGION_EXPERIENCE_SQL, ["coverage", "claim_year"]),
    ("high_risk_policies", plans.high_risk_policies, plans.HIGH_RISK_POLICIES_SQL, ["rank"]),
    ("policy_claim_count_distribution", plans.policy_claim_count_distribution,
     plans.POLICY_CLAIM_COUNT_DISTRIBUTION_SQL, ["n_claims"]),
    ("length_of_stay_distribution", plans.length_of_stay_distribution,
     plans.LENGTH_OF_STAY_DISTRIBUTION_SQL, ["care_type", "stay_days"]),
    ("claim_amount_distribution", plans.claim_amount_distribution,
     plans.CLAIM_AMOUNT_DISTRIBUTION_SQL, ["care_type"]),
    ("log_claim_amounts", plans.log_claim_amounts, plans.LOG_CLAIM_AMOUNTS_SQL, None),
    ("robust_scaled_policy_amounts", plans.robust_scaled_policy_amounts,
     plans.ROBUST_SCALED_POLICY_AMOUNTS_SQL, ["policy_id"]),
    ("claim_development_triangle", plans.claim_development_triangle,
     plans.CLAIM_DEVELOPMENT_TRIANGLE_SQL, ["month", "lag_months"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, keys):
    assert_same(job(spark, odd_dir), run_sql(sql, odd_dir), keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_reference_sql_at_small_scale(spark, small_dir, name, job, sql, keys):
    assert_same(job(spark, small_dir), run_sql(sql, small_dir), keys)
