"""Jobs on risk: prices per segment, policies to watch, large claims, episodes, and claim versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators import pricing, timelines
from claimcast.sources.tables import CLAIM_COLUMNS, read_claims, read_policies, read_policy_ends


def segment_risk_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected claims, claim size and premium per policy-year for plan, gender and age band."""
    return pricing.segment_premiums(pricing.segment_experience(
        read_policies(spark, data_dir), read_policy_ends(spark, data_dir), read_claims(spark, data_dir)))


def policy_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected claim cost of every policy in the coming year, with its rank and what happened."""
    return pricing.policy_risk(read_policies(spark, data_dir), read_claims(spark, data_dir))


LARGE_CLAIM_TAIL_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims WHERE approved_amount > 0),
a AS (SELECT FALSE AS w, care_type AS g, CAST(approved_amount AS DOUBLE) AS x FROM d
      UNION ALL SELECT TRUE, 'ALL', CAST(approved_amount AS DOUBLE) FROM d),
r AS (SELECT w, g, x, COUNT(*) OVER (PARTITION BY w, g) AS n, ROW_NUMBER() OVER (PARTITION BY w, g ORDER BY x DESC) AS p FROM a),
t AS (SELECT w, g, MAX(n) AS n, MAX(n) // 100 AS k, MAX(CASE WHEN p = n // 100 + 1 AND n >= 100 THEN x END) AS t FROM r GROUP BY 1, 2),
s AS (SELECT t.g, t.n, t.k, t.t, SUM(ln(x / t.t)) AS logs, AVG(x - t.t) AS e
      FROM t LEFT JOIN r ON r.w = t.w AND r.g IS NOT DISTINCT FROM t.g AND p <= t.k GROUP BY t.w, t.g, t.n, t.k, t.t)
SELECT g AS care_type, n, t AS threshold, CASE WHEN logs > 0 THEN k / logs END AS tail_index, e AS mean_excess,
       CASE WHEN logs > 0 THEN t * pow(1000.0 * k / n, logs / k) END AS one_in_1000,
       CASE WHEN logs > 0 THEN t * pow(10000.0 * k / n, logs / k) END AS one_in_10000 FROM s
"""


def large_claim_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large the largest claims get, per care type."""
    return pricing.large_claim_tail(read_claims(spark, data_dir))


CLAIM_EPISODES_SQL = """
WITH s AS (SELECT DISTINCT * FROM claims WHERE care_type = 'IP' AND policy_id IS NOT NULL AND discharge_ts >= admit_ts),
b AS (SELECT *, MAX(discharge_ts) OVER (PARTITION BY policy_id ORDER BY admit_ts, discharge_ts
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s),
n AS (SELECT *, SUM(CASE WHEN admit_ts <= before THEN 0 ELSE 1 END) OVER (
        PARTITION BY policy_id ORDER BY admit_ts, discharge_ts ROWS UNBOUNDED PRECEDING) AS episode FROM b),
e AS (SELECT policy_id, MIN(admit_ts) AS episode_start, MAX(discharge_ts) AS episode_end, COUNT(*) AS stays,
             COALESCE(SUM(approved_amount), 0) AS approved_amount FROM n GROUP BY policy_id, episode)
SELECT policy_id, episode_start, episode_end, stays, CAST(approved_amount AS DECIMAL(28,2)) AS approved_amount,
       CAST(floor(epoch_us(episode_start) / 86400e6 - epoch_us(LAG(episode_end) OVER (PARTITION BY policy_id ORDER BY episode_start)) / 86400e6)
            AS BIGINT) AS days_since_last FROM e
"""


def claim_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital episodes per policy: overlapping stays merged, with the days since the last one."""
    return timelines.claim_episodes(read_claims(spark, data_dir))


_CONTENT = [c for c in CLAIM_COLUMNS if c not in ("claim_id", "submitted_ts")]
CLAIM_STATE_AS_OF_SQL = f"""
WITH r AS (SELECT *, 0 AS d FROM claims UNION ALL BY NAME SELECT *, 1 AS d FROM claims_resent),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id, submitted_ts
        ORDER BY d DESC, {', '.join(f'{c} DESC NULLS LAST' for c in _CONTENT)}) AS p FROM r),
v AS (SELECT *, ROW({', '.join(_CONTENT)}) AS content FROM o WHERE p = 1),
c AS (SELECT *, LAG(content) OVER w AS old, ROW_NUMBER() OVER w AS place FROM v WINDOW w AS (PARTITION BY claim_id ORDER BY submitted_ts))
SELECT claim_id, {', '.join(_CONTENT)}, submitted_ts AS valid_from,
       LEAD(submitted_ts) OVER (PARTITION BY claim_id ORDER BY submitted_ts) AS valid_to
FROM c WHERE place = 1 OR content IS DISTINCT FROM old
"""


def claim_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all claims with their period of validity."""
    return timelines.claim_versions(read_claims(spark, data_dir), read_claims(spark, data_dir, "claims_resent"))


TIME_TO_FIRST_CLAIM_SQL = """
WITH p AS (SELECT policy_id, CAST(MIN(strptime(effective_raw, '%Y%m%d')) AS DATE) AS s,
             CASE WHEN COUNT(plan_code) = COUNT(*) AND MIN(plan_code) = MAX(plan_code) THEN MIN(plan_code) END AS plan_code
           FROM policies GROUP BY 1),
e AS (SELECT policy_id, CAST(MIN(strptime(ended_raw, '%Y%m%d')) AS DATE) AS e FROM policy_ends GROUP BY 1),
w AS (SELECT p.*, LEAST(COALESCE(e - 1, DATE '2025-07-31'), DATE '2025-07-31') AS last FROM p LEFT JOIN e ON p.policy_id = e.policy_id
      WHERE s >= DATE '2022-01-01'),
f AS (SELECT w.policy_id, ANY_VALUE(plan_code) AS plan_code, ANY_VALUE(s) AS s, ANY_VALUE(last) AS last, MIN(CAST(admit_ts AS DATE)) AS c
      FROM w LEFT JOIN claims ON claims.policy_id = w.policy_id AND CAST(admit_ts AS DATE) BETWEEN s AND last WHERE last >= s GROUP BY 1),
d AS (SELECT plan_code, COALESCE(c, last) - s AS day, c IS NOT NULL AS claimed FROM f),
x AS (SELECT plan_code, CAST(day AS INTEGER) AS day, COUNT(*) AS n, COUNT(*) FILTER (claimed) AS k FROM d GROUP BY 1, 2),
r AS (SELECT *, SUM(n) OVER (PARTITION BY plan_code ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS at_risk FROM x)
SELECT plan_code, day, CAST(at_risk AS BIGINT) AS at_risk, k AS first_claims,
       product(1 - k / at_risk) OVER (PARTITION BY plan_code ORDER BY day) AS claim_free FROM r WHERE k > 0
"""


def time_to_first_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long new policies stay claim-free, per plan."""
    return timelines.first_claim_curve(read_policies(spark, data_dir), read_policy_ends(spark, data_dir), read_claims(spark, data_dir))
