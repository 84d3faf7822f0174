"""Jobs on exposure, reserves and pricing signals.

Besides policies and claims they read ``policy_ends`` (ends of cover) and
``claim_payments`` (the payment ledger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators import actuarial
from claimcast.sources.tables import read_claim_payments, read_claims, read_policies, read_policy_ends

POLICY_EXPOSURE_MONTHS_SQL = """
WITH s AS (SELECT policy_id, CAST(MIN(strptime(effective_raw, '%Y%m%d')) AS DATE) AS s
           FROM policies WHERE policy_id IS NOT NULL GROUP BY 1),
e AS (SELECT policy_id, CAST(MIN(strptime(ended_raw, '%Y%m%d')) AS DATE) AS e FROM policy_ends GROUP BY 1),
c AS (SELECT s.policy_id, s, COALESCE(e, DATE '9999-12-31') AS e FROM s LEFT JOIN e ON s.policy_id = e.policy_id
      WHERE s IS NOT NULL AND (e IS NULL OR e > s)),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(admit_ts)), date_trunc('month', MAX(admit_ts)),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM claims),
d AS (SELECT month, CAST(month + INTERVAL 1 MONTH AS DATE) AS after FROM m),
x AS (SELECT month, COUNT(*) AS in_force,
             SUM(date_diff('day', GREATEST(s, month), LEAST(e, after))) / MAX(date_diff('day', month, after)) AS exposure
      FROM d JOIN c ON s < after AND e > month GROUP BY 1),
k AS (SELECT CAST(date_trunc('month', admit_ts) AS DATE) AS month, COUNT(*) AS n
      FROM claims JOIN c ON claims.policy_id = c.policy_id
      WHERE CAST(admit_ts AS DATE) >= s AND CAST(admit_ts AS DATE) < e GROUP BY 1)
SELECT m.month, COALESCE(in_force, 0) AS in_force, COALESCE(exposure, 0.0) AS exposure, COALESCE(n, 0) AS claims,
       CASE WHEN exposure > 0 THEN COALESCE(n, 0) / exposure END AS frequency
FROM m LEFT JOIN x ON m.month = x.month LEFT JOIN k ON m.month = k.month
"""


def policy_exposure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies in force, exposure and claims per exposed policy, by calendar month."""
    return actuarial.policy_exposure(read_policies(spark, data_dir), read_policy_ends(spark, data_dir), read_claims(spark, data_dir))


CLAIM_RESERVE_ESTIMATE_SQL = """
WITH a AS (SELECT claim_id, CAST(date_trunc('month', MIN(admit_ts)) AS DATE) AS i FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1),
p AS (SELECT i, CAST(date_trunc('month', payment_date) AS DATE) AS paid, amount
      FROM (SELECT DISTINCT * FROM claim_payments) q JOIN a ON q.claim_id = a.claim_id
      WHERE amount IS NOT NULL AND payment_date IS NOT NULL),
b AS (SELECT (SELECT MIN(i) FROM a) AS e, (SELECT MAX(paid) FROM p) AS v),
t AS (SELECT i, GREATEST(date_diff('month', i, paid), 0) AS k, SUM(amount) AS amount FROM p GROUP BY 1, 2),
r AS (SELECT CAST(unnest(generate_series(e, v, INTERVAL 1 MONTH)) AS DATE) AS i, v FROM b),
g AS (SELECT i, v, unnest(range(0, date_diff('month', i, v) + 1)) AS k FROM r),
c AS (SELECT g.i, g.k, MAX(date_diff('month', g.i, v)) AS top, COALESCE(SUM(amount), 0) AS c
      FROM g LEFT JOIN t ON t.i = g.i AND t.k <= g.k GROUP BY 1, 2),
f AS (SELECT x.k, CASE WHEN SUM(x.c) = 0 THEN 1.0 ELSE CAST(SUM(y.c) AS DOUBLE) / CAST(SUM(x.c) AS DOUBLE) END AS f
      FROM c x JOIN c y ON y.i = x.i AND y.k = x.k + 1 GROUP BY 1),
l AS (SELECT c.i, c.c, COALESCE(product(f), 1.0) AS factor FROM c LEFT JOIN f ON f.k >= c.k WHERE c.k = top GROUP BY 1, 2)
SELECT i AS admit_month, CAST(c AS DECIMAL(28,2)) AS paid, factor, CAST(c AS DOUBLE) * factor AS ultimate,
       CAST(c AS DOUBLE) * factor - CAST(c AS DOUBLE) AS reserve FROM l
"""


def claim_reserve_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-ladder reserve per admission month from the claims and the payment ledger."""
    return actuarial.reserve_estimate(read_claims(spark, data_dir), read_claim_payments(spark, data_dir))


ATTRIBUTE_SIGNAL_REPORT_SQL = """
WITH a AS (SELECT policy_id,
  CASE WHEN COUNT(gender) = COUNT(*) AND MIN(gender) = MAX(gender) THEN MIN(gender) END AS gender,
  CASE WHEN COUNT(plan_code) = COUNT(*) AND MIN(plan_code) = MAX(plan_code) THEN MIN(plan_code) END AS plan_code,
  CASE WHEN COUNT(domicile) = COUNT(*) AND MIN(domicile) = MAX(domicile) THEN MIN(domicile) END AS domicile
  FROM policies WHERE policy_id IS NOT NULL GROUP BY 1),
s AS (SELECT policy_id, CAST(SUM(approved_amount) AS DOUBLE) AS cost FROM claims GROUP BY 1),
y AS (SELECT a.*, ln(1 + COALESCE(cost, 0)) AS y FROM a LEFT JOIN s ON a.policy_id = s.policy_id),
l AS (SELECT 'gender' AS feature, gender AS a, NULL AS b, y FROM y
      UNION ALL SELECT 'plan_code', plan_code, NULL, y FROM y
      UNION ALL SELECT 'domicile', domicile, NULL, y FROM y
      UNION ALL SELECT 'gender*plan_code', gender, plan_code, y FROM y
      UNION ALL SELECT 'domicile*plan_code', domicile, plan_code, y FROM y),
g AS (SELECT feature, a, b, COUNT(*) AS n, var_pop(y) * COUNT(*) AS w FROM l GROUP BY 1, 2, 3),
f AS (SELECT feature, CAST(SUM(n) AS BIGINT) AS policies, COUNT(*) AS groups, SUM(w) AS w FROM g GROUP BY 1),
e AS (SELECT f.*, CASE WHEN t > 0 THEN 1 - w / t END AS explained FROM f, (SELECT var_pop(y) * COUNT(*) AS t FROM y))
SELECT feature, policies, groups, explained,
       CASE WHEN policies > groups THEN 1 - (1 - explained) * (policies - 1) / (policies - groups) END AS adjusted FROM e
"""


def attribute_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which policy attributes explain claim cost, alone and crossed with the plan."""
    return actuarial.attribute_signal(read_policies(spark, data_dir), read_claims(spark, data_dir))
