"""Policy jobs: typed ingest, preparation, dimension, enrichment, profiles.

Jobs that must leave a table behind write it (Parquet) to ``out_path`` or,
when none is given, to a fresh folder under the session's checkpoint root,
and return the table read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.functions.columns import NULL_TOKENS
from claimcast.operators import distribution as dist
from claimcast.operators import experience as exp
from claimcast.operators import policies as pol
from claimcast.operators.models import RidgeParams, fit_ridge
from claimcast.session import scratch_path
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import read_claims, read_policies, typed_policies

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _date(col: str) -> str:
    return f"CAST(strptime({col}, '%Y%m%d') AS DATE)"


_AGE = "date_diff('day', {b}, {e}) / 365.25"

_CODES_CTE = """codes AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS code
  FROM (SELECT 'gender' AS column_name, gender AS value FROM policies
        UNION SELECT 'plan_code', plan_code FROM policies
        UNION SELECT 'domicile', domicile FROM policies))"""

_COVERAGE = ("CASE plan_code WHEN 'M-001' THEN 'Worldwide' WHEN 'M-002' THEN 'Asia' "
             "WHEN 'M-003' THEN 'Domestic' END")


def _out(spark: SparkSession, job: str, out_path: str | None) -> str:
    return out_path or scratch_path(spark, job)


INGEST_POLICIES_SQL = f"""
SELECT {_tok('policy_id')} AS policy_id,
       {_date(_tok('birth_raw'))} AS birth_date,
       {_date(_tok('effective_raw'))} AS effective_date,
       {_tok('gender')} AS gender, {_tok('plan_code')} AS plan_code, {_tok('domicile')} AS domicile
FROM policies
"""


def ingest_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy file bound by header name to a typed table; missing-value
    tokens become null and a malformed date fails the job."""
    return typed_policies(read_policies(spark, data_dir))


PREPARED_POLICIES_SQL = f"""
WITH {_CODES_CTE},
p AS (SELECT *, {_date('birth_raw')} AS birth_date, {_date('effective_raw')} AS effective_date FROM policies)
SELECT p.policy_id, p.birth_date, p.effective_date, p.gender, p.plan_code, p.domicile,
       {_AGE.format(b='p.birth_date', e='p.effective_date')} AS age,
       g.code AS gender_code, pc.code AS plan_code_code, d.code AS domicile_code,
       {_COVERAGE.replace('plan_code', 'p.plan_code')} AS coverage
FROM p
LEFT JOIN codes g ON g.column_name = 'gender' AND g.value IS NOT DISTINCT FROM p.gender
LEFT JOIN codes pc ON pc.column_name = 'plan_code' AND pc.value IS NOT DISTINCT FROM p.plan_code
LEFT JOIN codes d ON d.column_name = 'domicile' AND d.value IS NOT DISTINCT FROM p.domicile
"""


def prepared_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy rows with age at policy start, sorted label codes and coverage."""
    return pol.prepare_policies(read_policies(spark, data_dir))


POLICY_LABEL_CODES_SQL = f"WITH {_CODES_CTE} SELECT column_name, value, code FROM codes"


def policy_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender, plan and domicile dictionaries with their sorted codes."""
    return pol.label_codes(read_policies(spark, data_dir))


POLICY_DIMENSION_SQL = """
WITH a AS (
  SELECT policy_id, COUNT(*) AS records,
         CASE WHEN COUNT(birth_raw) = COUNT(*) AND MIN(birth_raw) = MAX(birth_raw) THEN MIN(birth_raw) END AS birth_raw,
         CASE WHEN COUNT(effective_raw) = COUNT(*) AND MIN(effective_raw) = MAX(effective_raw) THEN MIN(effective_raw) END AS effective_raw,
         CASE WHEN COUNT(gender) = COUNT(*) AND MIN(gender) = MAX(gender) THEN MIN(gender) END AS gender,
         CASE WHEN COUNT(plan_code) = COUNT(*) AND MIN(plan_code) = MAX(plan_code) THEN MIN(plan_code) END AS plan_code,
         CASE WHEN COUNT(domicile) = COUNT(*) AND MIN(domicile) = MAX(domicile) THEN MIN(domicile) END AS domicile
  FROM policies GROUP BY policy_id),
d AS (SELECT policy_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM policies) GROUP BY policy_id)
SELECT a.policy_id, CAST(strptime(birth_raw, '%Y%m%d') AS DATE) AS birth_date,
       CAST(strptime(effective_raw, '%Y%m%d') AS DATE) AS effective_date,
       gender, plan_code, domicile, records, d.n > 1 AS conflicting
FROM a JOIN d ON a.policy_id = d.policy_id
"""


def policy_dimension(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per policy number, conflicting records resolved to null and
    flagged; written as a table and returned from the written files."""
    dim = pol.policy_dimension(read_policies(spark, data_dir))
    return write_table(dim, _out(spark, "policy-dimension", out_path))


ENRICHED_POLICY_TABLE_SQL = f"""
WITH {_CODES_CTE},
p AS (SELECT *, {_date('birth_raw')} AS birth_date, {_date('effective_raw')} AS effective_date FROM policies),
e AS (
  SELECT policy_id, COUNT(claim_id) AS total_claims,
         CAST(SUM(approved_amount) AS DOUBLE) AS total_claim_amount,
         CAST(SUM(approved_amount) AS DOUBLE) / NULLIF(COUNT(approved_amount), 0) AS avg_claim_amount,
         stddev_samp(CAST(approved_amount AS DOUBLE)) AS std_claim_amount,
         CAST(MIN(approved_amount) AS DOUBLE) AS min_claim, CAST(MAX(approved_amount) AS DOUBLE) AS max_claim,
         CAST(SUM(hospital_cost) AS DOUBLE) AS total_hospital_cost,
         CAST(SUM(hospital_cost) AS DOUBLE) / NULLIF(COUNT(hospital_cost), 0) AS avg_hospital_cost,
         CAST(SUM(s) AS DOUBLE) AS total_los, CAST(SUM(s) AS DOUBLE) / NULLIF(COUNT(s), 0) AS avg_los,
         AVG(CASE WHEN care_type = 'IP' THEN 1.0 ELSE 0.0 END) AS inpatient_ratio,
         AVG(CASE WHEN settlement = 'C' THEN 1.0 ELSE 0.0 END) AS cashless_ratio
  FROM (SELECT *, CAST(floor(date_diff('microsecond', admit_ts, discharge_ts) / 86400000000.0) AS BIGINT) AS s
        FROM claims WHERE policy_id IS NOT NULL)
  GROUP BY policy_id)
SELECT p.policy_id, p.birth_date, p.effective_date, p.gender, p.plan_code, p.domicile,
       COALESCE({_AGE.format(b='p.birth_date', e='p.effective_date')}, 0) AS age,
       COALESCE(g.code, 0) AS gender_code, COALESCE(pc.code, 0) AS plan_code_code,
       COALESCE(d.code, 0) AS domicile_code,
       COALESCE({_COVERAGE.replace('plan_code', 'p.plan_code')}, '0') AS coverage,
       COALESCE(e.total_claims, 0) AS total_claims,
       COALESCE(e.total_claim_amount, 0) AS total_claim_amount,
       COALESCE(e.avg_claim_amount, 0) AS avg_claim_amount,
       COALESCE(e.std_claim_amount, 0) AS std_claim_amount,
       COALESCE(e.min_claim, 0) AS min_claim, COALESCE(e.max_claim, 0) AS max_claim,
       COALESCE(e.total_hospital_cost, 0) AS total_hospital_cost,
       COALESCE(e.avg_hospital_cost, 0) AS avg_hospital_cost,
       COALESCE(e.total_los, 0) AS total_los, COALESCE(e.avg_los, 0) AS avg_los,
       COALESCE(e.inpatient_ratio, 0) AS inpatient_ratio, COALESCE(e.cashless_ratio, 0) AS cashless_ratio
FROM p
LEFT JOIN codes g ON g.column_name = 'gender' AND g.value IS NOT DISTINCT FROM p.gender
LEFT JOIN codes pc ON pc.column_name = 'plan_code' AND pc.value IS NOT DISTINCT FROM p.plan_code
LEFT JOIN codes d ON d.column_name = 'domicile' AND d.value IS NOT DISTINCT FROM p.domicile
LEFT JOIN e ON p.policy_id = e.policy_id
"""

_MEASURES = ["total_claims", "total_claim_amount", "avg_claim_amount", "std_claim_amount",
             "min_claim", "max_claim", "total_hospital_cost", "avg_hospital_cost", "total_los",
             "avg_los", "inpatient_ratio", "cashless_ratio"]


def enrich_policies(prepared: DataFrame, experience: DataFrame) -> DataFrame:
    """Left-join claim experience onto every policy row; every null left
    afterwards becomes 0 (coverage becomes the text '0'), dates stay null.

    The experience table was aggregated before the join, so the join sees
    one row per policy whatever the claim volume.
    """
    joined = prepared.join(experience, "policy_id", "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType))
             for c in ["age", "gender_code", "plan_code_code", "domicile_code", *_MEASURES]}
    fills["coverage"] = F.coalesce(F.col("coverage"), F.lit("0"))
    return joined.withColumns(fills).select(*prepared.columns, *_MEASURES)


def enriched_policy_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Prepared policies with their claim experience, written as a table."""
    policies = read_policies(spark, data_dir)
    prepared = pol.prepare_policies(policies)
    experience = exp.policy_experience(read_claims(spark, data_dir))
    return write_table(enrich_policies(prepared, experience), _out(spark, "enriched-policies", out_path))


CLAIMS_WITH_POLICY_SQL = """
WITH a AS (
  SELECT policy_id,
         CASE WHEN COUNT(plan_code) = COUNT(*) AND MIN(plan_code) = MAX(plan_code) THEN MIN(plan_code) END AS plan_code,
         CASE WHEN COUNT(gender) = COUNT(*) AND MIN(gender) = MAX(gender) THEN MIN(gender) END AS gender,
         CASE WHEN COUNT(domicile) = COUNT(*) AND MIN(domicile) = MAX(domicile) THEN MIN(domicile) END AS domicile,
         CASE WHEN COUNT(birth_raw) = COUNT(*) AND MIN(birth_raw) = MAX(birth_raw) THEN MIN(birth_raw) END AS birth_raw,
         CASE WHEN COUNT(effective_raw) = COUNT(*) AND MIN(effective_raw) = MAX(effective_raw) THEN MIN(effective_raw) END AS effective_raw
  FROM policies GROUP BY policy_id)
SELECT c.claim_id, c.policy_id, c.admit_ts, c.approved_amount, a.plan_code,
       CASE a.plan_code WHEN 'M-001' THEN 'Worldwide' WHEN 'M-002' THEN 'Asia' WHEN 'M-003' THEN 'Domestic' END AS coverage,
       a.gender, a.domicile,
       date_diff('day', CAST(strptime(a.birth_raw, '%Y%m%d') AS DATE), CAST(strptime(a.effective_raw, '%Y%m%d') AS DATE)) / 365.25 AS age,
       a.policy_id IS NOT NULL AS policy_found
FROM claims c LEFT JOIN a ON c.policy_id = a.policy_id
"""


def claims_with_policy(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Each claim with its policy's agreed plan, coverage, gender, domicile
    and age.  Policy numbers whose rows disagree are written to a report
    table at ``report_path`` (or a fresh scratch folder)."""
    from claimcast.functions.columns import age_years, coverage_region, parse_compact_date
    claims = read_claims(spark, data_dir)
    policies = read_policies(spark, data_dir)
    write_table(pol.disagreeing_policy_ids(policies), _out(spark, "disagreeing-policies", report_path))
    joined = pol.attach_policy(claims, policies)
    age = age_years(parse_compact_date("birth_raw", "birth date"),
                    parse_compact_date("effective_raw", "policy start"))
    return joined.select("claim_id", "policy_id", "admit_ts", "approved_amount", "plan_code",
                         coverage_region("plan_code").alias("coverage"), "gender", "domicile",
                         age.alias("age"), "policy_found")


CONFLICTING_POLICY_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM policies),
v AS (SELECT policy_id, COUNT(*) AS distinct_rows,
             list_sort(list_distinct(list(plan_code) FILTER (WHERE plan_code IS NOT NULL))) AS plan_codes,
             list_sort(list_distinct(list(domicile) FILTER (WHERE domicile IS NOT NULL))) AS domiciles
      FROM d GROUP BY policy_id HAVING COUNT(*) > 1),
r AS (SELECT policy_id, COUNT(*) AS rows FROM policies GROUP BY policy_id)
SELECT v.policy_id, r.rows, v.distinct_rows, v.plan_codes, v.domiciles FROM v JOIN r ON v.policy_id = r.policy_id
"""


def conflicting_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy numbers whose rows differ, with their plan and domicile variants."""
    return pol.conflicting_policy_records(read_policies(spark, data_dir))


DEMOGRAPHIC_PROFILE_SQL = """
WITH a AS (
  SELECT policy_id,
         CASE WHEN COUNT(gender) = COUNT(*) AND MIN(gender) = MAX(gender) THEN MIN(gender) END AS gender,
         CASE WHEN COUNT(plan_code) = COUNT(*) AND MIN(plan_code) = MAX(plan_code) THEN MIN(plan_code) END AS plan_code,
         CASE WHEN COUNT(birth_raw) = COUNT(*) AND MIN(birth_raw) = MAX(birth_raw) THEN MIN(birth_raw) END AS birth_raw,
         CASE WHEN COUNT(effective_raw) = COUNT(*) AND MIN(effective_raw) = MAX(effective_raw) THEN MIN(effective_raw) END AS effective_raw
  FROM policies GROUP BY policy_id),
b AS (SELECT policy_id, gender, plan_code,
             date_diff('day', CAST(strptime(birth_raw, '%Y%m%d') AS DATE), CAST(strptime(effective_raw, '%Y%m%d') AS DATE)) / 365.25 AS age
      FROM a),
c AS (SELECT policy_id, COUNT(*) AS n, SUM(approved_amount) AS amt FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id)
SELECT gender, plan_code,
       CASE WHEN age >= 0 AND age < 18 THEN '0-18' WHEN age >= 18 AND age < 30 THEN '18-30'
            WHEN age >= 30 AND age < 45 THEN '30-45' WHEN age >= 45 AND age < 60 THEN '45-60'
            WHEN age >= 60 THEN '60+' END AS age_band,
       COUNT(*) AS policies, CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS claims,
       CAST(COALESCE(SUM(c.amt), 0) AS DECIMAL(28,2)) AS total_amount,
       COALESCE(SUM(c.n), 0) / COUNT(*) AS claims_per_policy
FROM b LEFT JOIN c ON b.policy_id = c.policy_id
GROUP BY 1, 2, 3
"""


def demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, claims and approved totals per gender, plan and age band."""
    return dist.demographic_profile(read_policies(spark, data_dir), read_claims(spark, data_dir))


POLICY_INTERACTION_TERMS_SQL = f"""
WITH {_CODES_CTE},
p AS (SELECT *, date_diff('day', CAST(strptime(birth_raw, '%Y%m%d') AS DATE),
                          CAST(strptime(effective_raw, '%Y%m%d') AS DATE)) / 365.25 AS age FROM policies)
SELECT p.policy_id, p.gender || '_' || p.plan_code AS gender_plan, p.plan_code || '_' || p.domicile AS plan_domicile,
       p.age, p.age * g.code AS age_x_gender, p.age * pc.code AS age_x_plan
FROM p
LEFT JOIN codes g ON g.column_name = 'gender' AND g.value IS NOT DISTINCT FROM p.gender
LEFT JOIN codes pc ON pc.column_name = 'plan_code' AND pc.value IS NOT DISTINCT FROM p.plan_code
"""


def policy_interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender x plan and plan x domicile crosses, age x code products."""
    return dist.policy_interaction_terms(read_policies(spark, data_dir))


POLICY_AGE_BANDS_SQL = """
WITH p AS (SELECT policy_id, date_diff('day', CAST(strptime(birth_raw, '%Y%m%d') AS DATE),
                                      CAST(strptime(effective_raw, '%Y%m%d') AS DATE)) / 365.25 AS age FROM policies)
SELECT policy_id, age,
       CASE WHEN age >= 0 AND age < 18 THEN '0-18' WHEN age >= 18 AND age < 30 THEN '18-30'
            WHEN age >= 30 AND age < 45 THEN '30-45' WHEN age >= 45 AND age < 60 THEN '45-60'
            WHEN age >= 60 THEN '60+' END AS age_band
FROM p
"""


def policy_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at policy start and its band for each policy row."""
    return dist.policy_age_bands(read_policies(spark, data_dir))


RIDGE_FEATURES = ["age", "gender_code", "plan_code_code", "domicile_code"]


def policy_cost_training_rows(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per policy row: approved claim total ``y`` and the policy features."""
    prepared = pol.prepare_policies(policies)
    totals = (claims.filter(F.col("policy_id").isNotNull()).groupBy("policy_id")
                    .agg(F.sum("approved_amount").alias("_y")))
    rows = prepared.join(totals, "policy_id", "left")
    return rows.select(F.coalesce(F.col("_y").cast("double"), F.lit(0.0)).alias("y"),
                       F.coalesce("age", F.lit(0.0)).alias("age"),
                       *[F.col(c).cast("double").alias(c) for c in RIDGE_FEATURES[1:]])


def ridge_policy_cost_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression of each policy row's approved claim total on age and
    the label codes: one row per term (intercept first)."""
    train = policy_cost_training_rows(read_policies(spark, data_dir), read_claims(spark, data_dir))
    models = fit_ridge(train, RIDGE_FEATURES, ["y"], RidgeParams(alpha))
    model = models["y"]
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(v)) for f, v in zip(RIDGE_FEATURES, model.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "term string, coefficient double")
