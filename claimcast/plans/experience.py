"""Claim experience reports: monthly roll-ups, segment splits, distributions.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns the result DataFrame.  Where SQL can
state the result, a reference query over views named ``policies``,
``claims`` and ``claims_resent`` sits beside the job as a constant; the
tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.operators import distribution as dist
from claimcast.operators import experience as exp
from claimcast.operators.deliveries import merge_deliveries
from claimcast.sources.tables import read_claims, read_policies

# ---- shared SQL fragments (DuckDB dialect) ----

_MONTH = "CAST(date_trunc('month', admit_ts) AS DATE)"
_STAY = "CAST(floor(date_diff('microsecond', admit_ts, discharge_ts) / 86400000000.0) AS BIGINT)"


def _agreed(col: str) -> str:
    return (f"CASE WHEN COUNT({col}) = COUNT(*) AND MIN({col}) = MAX({col}) "
            f"THEN MIN({col}) END AS {col}")


def _monthly_select(keys: str = "") -> str:
    return f"""{keys}{_MONTH} AS month, COUNT(*) AS frequency,
       CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(COALESCE(SUM(hospital_cost), 0) AS DECIMAL(28,2)) AS hospital_cost,
       COUNT(DISTINCT policy_id) AS claimants,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity"""


# ---- monthly roll-ups ----

MONTHLY_EXPERIENCE_SQL = f"""
SELECT {_monthly_select()},
       CAST(year(admit_ts) AS INTEGER) AS year, CAST(month(admit_ts) AS INTEGER) AS month_num
FROM claims WHERE admit_ts IS NOT NULL
GROUP BY {_MONTH}, year(admit_ts), month(admit_ts)
"""


def monthly_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim frequency, severity, approved and hospital-cost totals and
    distinct claimants per admission month (resubmissions count again)."""
    m = exp.monthly_experience(read_claims(spark, data_dir))
    return m.withColumns({"year": F.year("month"), "month_num": F.month("month")})


def _by_attribute_sql(attribute: str) -> str:
    return f"""
WITH pa AS (SELECT policy_id, {_agreed(attribute)} FROM policies GROUP BY policy_id)
SELECT pa.{attribute}, {_monthly_select()}
FROM claims c LEFT JOIN pa ON c.policy_id = pa.policy_id
WHERE admit_ts IS NOT NULL
GROUP BY pa.{attribute}, {_MONTH}
""".replace("COUNT(DISTINCT policy_id)", "COUNT(DISTINCT c.policy_id)")


MONTHLY_EXPERIENCE_BY_PLAN_SQL = _by_attribute_sql("plan_code")


def monthly_experience_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly experience per agreed plan code of the claim's policy."""
    return exp.monthly_experience_by_policy_attribute(
        read_claims(spark, data_dir), read_policies(spark, data_dir), "plan_code")


MONTHLY_EXPERIENCE_BY_DOMICILE_GAPFREE_SQL = f"""
WITH pa AS (SELECT policy_id, {_agreed('domicile')} FROM policies GROUP BY policy_id),
m AS (
  SELECT pa.domicile, {_monthly_select()}
  FROM claims c LEFT JOIN pa ON c.policy_id = pa.policy_id
  WHERE admit_ts IS NOT NULL GROUP BY pa.domicile, {_MONTH}
),
b AS (SELECT domicile, MIN(month) AS lo, MAX(month) AS hi FROM m GROUP BY domicile),
cal AS (SELECT domicile, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT cal.domicile, cal.month,
       COALESCE(m.frequency, 0) AS frequency,
       COALESCE(m.total_amount, 0) AS total_amount,
       COALESCE(m.hospital_cost, 0) AS hospital_cost,
       COALESCE(m.claimants, 0) AS claimants,
       COALESCE(m.severity, 0.0) AS severity
FROM cal LEFT JOIN m ON cal.domicile IS NOT DISTINCT FROM m.domicile AND cal.month = m.month
""".replace("COUNT(DISTINCT policy_id)", "COUNT(DISTINCT c.policy_id)")


def monthly_experience_by_domicile_gapfree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly experience per agreed domicile with claim-free months inside
    each domicile's span filled in as zero rows."""
    m = exp.monthly_experience_by_policy_attribute(
        read_claims(spark, data_dir), read_policies(spark, data_dir), "domicile")
    return exp.fill_calendar(m, ["domicile"], {"frequency": "bigint", "total_amount": exp.MONEY,
                                               "hospital_cost": exp.MONEY, "claimants": "bigint",
                                               "severity": "double"})


def _by_claim_column_sql(col: str) -> str:
    return f"""
SELECT {_monthly_select(col + ', ')}
FROM claims WHERE admit_ts IS NOT NULL GROUP BY {col}, {_MONTH}
"""


MONTHLY_EXPERIENCE_BY_CARE_TYPE_SQL = _by_claim_column_sql("care_type")
MONTHLY_EXPERIENCE_BY_SETTLEMENT_SQL = _by_claim_column_sql("settlement")


def monthly_experience_by_care_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly experience per stored care type (inpatient, outpatient, ...)."""
    return exp.monthly_experience(read_claims(spark, data_dir), ["care_type"])


def monthly_experience_by_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly experience per stored settlement (cashless, reimbursement, ...)."""
    return exp.monthly_experience(read_claims(spark, data_dir), ["settlement"])


DIAGNOSIS_CATEGORY_MONTHLY_SQL = f"""
SELECT COALESCE(substr(icd_code, 1, 1), 'n') AS category, {_MONTH} AS month, COUNT(*) AS frequency,
       CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity
FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1, 2
"""


def diagnosis_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claims and approved totals per diagnosis category (first
    character of the code; a missing code is category 'n')."""
    return exp.diagnosis_category_monthly(read_claims(spark, data_dir))


MONTHLY_CLAIM_MIX_SQL = f"""
SELECT {_MONTH} AS month, COUNT(*) AS claims,
       AVG(CASE WHEN care_type = 'IP' THEN 1.0 ELSE 0.0 END) AS inpatient_share,
       AVG(CASE WHEN settlement = 'C' THEN 1.0 ELSE 0.0 END) AS cashless_share,
       AVG({_STAY}) AS mean_stay,
       CAST(SUM(CASE WHEN {_STAY} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_stays
FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1
"""


def monthly_claim_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: inpatient and cashless shares, mean stay, negative stays."""
    return exp.monthly_claim_mix(read_claims(spark, data_dir))


PAYMENT_LAG_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT admit_ts, paid_raw,
         CASE WHEN regexp_full_match(paid_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?)?')
              THEN TRY_CAST(paid_raw AS TIMESTAMP) END AS paid_ts
  FROM claims WHERE admit_ts IS NOT NULL)
SELECT {_MONTH} AS month, COUNT(*) AS claims, COUNT(paid_ts) AS paid,
       CAST(SUM(CASE WHEN paid_raw = 'pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending,
       CAST(SUM(CASE WHEN paid_ts IS NULL AND paid_raw IS DISTINCT FROM 'pending' THEN 1 ELSE 0 END) AS BIGINT) AS unknown,
       AVG(date_diff('day', CAST(admit_ts AS DATE), CAST(paid_ts AS DATE))) AS mean_days_to_pay,
       CAST(MAX(date_diff('day', CAST(admit_ts AS DATE), CAST(paid_ts AS DATE))) AS INTEGER) AS max_days_to_pay
FROM c GROUP BY 1
"""


def payment_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission month: paid, pending and unknown claims, days to payment."""
    return exp.payment_lag_by_month(read_claims(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
SELECT (SELECT COUNT(*) FROM policies) AS policy_rows, COUNT(*) AS claim_rows,
       MIN({_MONTH}) AS first_month, MAX({_MONTH}) AS last_month,
       COUNT(DISTINCT {_MONTH}) AS n_months
FROM claims
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview: row counts, first and last claim month, months."""
    return exp.dataset_summary(read_policies(spark, data_dir), read_claims(spark, data_dir))


POLICY_EXPERIENCE_SQL = f"""
SELECT policy_id, COUNT(*) AS total_claims,
       COALESCE(CAST(SUM(approved_amount) AS DOUBLE), 0) AS total_claim_amount,
       COALESCE(CAST(SUM(approved_amount) AS DOUBLE) / COUNT(approved_amount), 0) AS avg_claim_amount,
       COALESCE(stddev_samp(CAST(approved_amount AS DOUBLE)), 0) AS std_claim_amount,
       COALESCE(CAST(MIN(approved_amount) AS DOUBLE), 0) AS min_claim,
       COALESCE(CAST(MAX(approved_amount) AS DOUBLE), 0) AS max_claim,
       COALESCE(CAST(SUM(hospital_cost) AS DOUBLE), 0) AS total_hospital_cost,
       COALESCE(CAST(SUM(hospital_cost) AS DOUBLE) / COUNT(hospital_cost), 0) AS avg_hospital_cost,
       COALESCE(CAST(SUM({_STAY}) AS DOUBLE), 0) AS total_los,
       COALESCE(CAST(SUM({_STAY}) AS DOUBLE) / COUNT({_STAY}), 0) AS avg_los,
       AVG(CASE WHEN care_type = 'IP' THEN 1.0 ELSE 0.0 END) AS inpatient_ratio,
       AVG(CASE WHEN settlement = 'C' THEN 1.0 ELSE 0.0 END) AS cashless_ratio
FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id
"""


def policy_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: claim count, approved amount statistics, hospital cost,
    stay length and inpatient and cashless shares."""
    return exp.policy_experience(read_claims(spark, data_dir))


TOP_DIAGNOSIS_CATEGORIES_SQL = """
WITH g AS (
  SELECT CAST(year(admit_ts) AS INTEGER) AS claim_year, COALESCE(substr(icd_code, 1, 1), 'n') AS category,
         COUNT(*) AS claims, CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY claim_year ORDER BY total_amount DESC, category) AS INTEGER) AS rank FROM g)
SELECT claim_year, rank, category, claims, total_amount FROM r WHERE rank <= 5
"""


def top_diagnosis_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five diagnosis categories with the largest approved totals per year."""
    return exp.top_diagnosis_categories(read_claims(spark, data_dir), k)


COVERAGE_REGION_EXPERIENCE_SQL = f"""
WITH pa AS (SELECT policy_id, {_agreed('plan_code')} FROM policies GROUP BY policy_id)
SELECT CASE pa.plan_code WHEN 'M-001' THEN 'Worldwide' WHEN 'M-002' THEN 'Asia' WHEN 'M-003' THEN 'Domestic' END AS coverage,
       CAST(year(admit_ts) AS INTEGER) AS claim_year, COUNT(*) AS claims,
       CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       COUNT(DISTINCT c.policy_id) AS claimants,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity
FROM claims c LEFT JOIN pa ON c.policy_id = pa.policy_id
WHERE admit_ts IS NOT NULL GROUP BY 1, 2
"""


def coverage_region_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly claims, approved totals, claimants and severity per coverage region."""
    return exp.yearly_experience_by_coverage(read_claims(spark, data_dir), read_policies(spark, data_dir))


HIGH_RISK_POLICIES_SQL = """
WITH g AS (SELECT policy_id, CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS total_amount,
                  COUNT(*) AS total_claims FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, policy_id) AS INTEGER) AS rank, * FROM g)
SELECT rank, policy_id, total_amount, total_claims FROM r WHERE rank <= 100
"""


def high_risk_policies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k policies with the largest approved claim totals, for risk review."""
    return exp.high_risk_policies(read_claims(spark, data_dir), k)


POLICY_CLAIM_COUNT_DISTRIBUTION_SQL = """
WITH ids AS (SELECT DISTINCT policy_id FROM policies),
n AS (SELECT policy_id, COUNT(*) AS n FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id),
p AS (SELECT COALESCE(n.n, 0) AS n_claims FROM ids LEFT JOIN n ON ids.policy_id = n.policy_id)
SELECT CAST(n_claims AS BIGINT) AS n_claims, COUNT(*) AS policies,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM p GROUP BY n_claims
"""


def policy_claim_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many policies made zero, one, two or more claims."""
    return exp.policy_claim_count_distribution(read_policies(spark, data_dir),
                                               read_claims(spark, data_dir))


LENGTH_OF_STAY_DISTRIBUTION_SQL = f"""
SELECT care_type, {_STAY} AS stay_days, COUNT(*) AS claims,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY care_type) AS share
FROM claims GROUP BY care_type, {_STAY}
"""


def length_of_stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per care type and stay length, negative stays included."""
    return exp.length_of_stay_distribution(read_claims(spark, data_dir))


def approx_monthly_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly frequency with an approximate distinct claimant count."""
    return dist.approx_monthly_claimants(read_claims(spark, data_dir))


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of approved amounts per care type."""
    return dist.approx_amount_quantiles(read_claims(spark, data_dir))


CLAIM_AMOUNT_DISTRIBUTION_SQL = """
WITH s AS (SELECT care_type AS g, approved_amount AS x FROM claims
           UNION ALL SELECT 'ALL' AS g, approved_amount AS x FROM claims),
m AS (SELECT g, COUNT(x) AS n, COUNT(*) - COUNT(x) AS n_null,
             CAST(SUM(x) AS DOUBLE) / NULLIF(COUNT(x), 0) AS mean,
             stddev_samp(CAST(x AS DOUBLE)) AS std,
             CAST(MIN(x) AS DOUBLE) AS min,
             quantile_cont(CAST(x AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(x AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(x AS DOUBLE), 0.75) AS q3,
             CAST(MAX(x) AS DOUBLE) AS max,
             AVG(CAST(x AS DOUBLE)) AS mu FROM s GROUP BY g),
k AS (SELECT s.g, AVG(power(CAST(x AS DOUBLE) - mu, 3)) AS m3, AVG(power(CAST(x AS DOUBLE) - mu, 2)) AS m2
      FROM s JOIN m ON s.g IS NOT DISTINCT FROM m.g WHERE x IS NOT NULL GROUP BY s.g)
SELECT m.g AS care_type, n, n_null, mean, std, min, q1, median, q3, max,
       CASE WHEN n >= 2 AND max > min THEN m3 / power(m2, 1.5) END AS skewness
FROM m LEFT JOIN k ON m.g IS NOT DISTINCT FROM k.g
"""


def claim_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved amount distribution per care type plus an 'ALL' row: count,
    mean, spread, exact quartiles and skewness."""
    return dist.claim_amount_distribution(read_claims(spark, data_dir))


LOG_CLAIM_AMOUNTS_SQL = """
SELECT claim_id, approved_amount, hospital_cost,
       CASE WHEN approved_amount > -1 THEN ln(1 + CAST(approved_amount AS DOUBLE)) END AS log_approved,
       CASE WHEN hospital_cost > -1 THEN ln(1 + CAST(hospital_cost AS DOUBLE)) END AS log_cost
FROM claims
"""


def log_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + amount) of approved amounts and hospital costs per claim row."""
    return dist.log_claim_amounts(read_claims(spark, data_dir))


ROBUST_SCALED_POLICY_AMOUNTS_SQL = """
WITH p AS (SELECT policy_id, CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) AS total_amount,
                  CAST(COALESCE(SUM(hospital_cost), 0) AS DOUBLE) AS total_cost,
                  CAST(COUNT(*) AS DOUBLE) AS n_claims
           FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id),
q AS (SELECT quantile_cont(total_amount, 0.5) AS am, quantile_cont(total_amount, 0.75) - quantile_cont(total_amount, 0.25) AS ai,
             quantile_cont(total_cost, 0.5) AS cm, quantile_cont(total_cost, 0.75) - quantile_cont(total_cost, 0.25) AS ci,
             quantile_cont(n_claims, 0.5) AS nm, quantile_cont(n_claims, 0.75) - quantile_cont(n_claims, 0.25) AS ni FROM p)
SELECT policy_id,
       (total_amount - am) / CASE WHEN ai = 0 THEN 1 ELSE ai END AS total_amount_scaled,
       (total_cost - cm) / CASE WHEN ci = 0 THEN 1 ELSE ci END AS total_cost_scaled,
       (n_claims - nm) / CASE WHEN ni = 0 THEN 1 ELSE ni END AS n_claims_scaled
FROM p, q
"""


def robust_scaled_policy_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-policy claim totals scaled by median and interquartile range."""
    totals = dist.policy_totals(read_claims(spark, data_dir))
    return dist.robust_scale(totals, ["total_amount", "total_cost", "n_claims"], ["policy_id"])


MONTHLY_EXPERIENCE_LATEST_SQL = f"""
WITH u AS (SELECT *, 0 AS d FROM claims UNION ALL SELECT *, 1 AS d FROM claims_resent),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY d DESC, submitted_ts DESC NULLS LAST, policy_id DESC NULLS LAST, admit_ts DESC NULLS LAST, approved_amount DESC NULLS LAST, hospital_cost DESC NULLS LAST) AS rn FROM u),
claims AS (SELECT * FROM r WHERE rn = 1)
SELECT {_monthly_select()} FROM claims WHERE admit_ts IS NOT NULL GROUP BY {_MONTH}
"""


def monthly_experience_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly experience on the current claim state: both deliveries merged,
    later versions winning and resubmissions removed."""
    current = merge_deliveries(read_claims(spark, data_dir), read_claims(spark, data_dir, "claims_resent"),
                               ["claim_id", "submitted_ts", "policy_id", "admit_ts", "approved_amount", "hospital_cost"])
    return exp.monthly_experience(current)


CLAIM_DEVELOPMENT_TRIANGLE_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', admit_ts) AS DATE) AS month, approved_amount,
         CASE WHEN regexp_full_match(paid_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
              THEN TRY_CAST(paid_raw AS TIMESTAMP) END AS paid_ts
  FROM claims WHERE admit_ts IS NOT NULL),
g AS (
  SELECT month, CAST(date_diff('month', month, CAST(date_trunc('month', paid_ts) AS DATE)) AS INTEGER) AS lag_months,
         COUNT(*) AS paid_claims, CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS paid_amount
  FROM c WHERE paid_ts IS NOT NULL GROUP BY 1, 2)
SELECT month, lag_months, paid_claims, paid_amount,
       CAST(SUM(paid_claims) OVER (PARTITION BY month ORDER BY lag_months
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_claims,
       CAST(SUM(paid_amount) OVER (PARTITION BY month ORDER BY lag_months
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_amount
FROM g
"""


def claim_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid claims and amounts by admission month and months to payment,
    with running totals per admission month: the input of reserve estimates."""
    return exp.claim_development_triangle(read_claims(spark, data_dir))
