"""Distributions, transforms and segment profiles of claim amounts.

Exact quartiles use the distributed order statistics of ``ranking``; the
approximate variants use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), whose state per group is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions.columns import age_band, age_years, claim_month, parse_compact_date
from claimcast.operators.policies import apply_label_codes, label_codes, resolve_policy_attributes
from claimcast.operators.ranking import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
UPPER_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
ALL_GROUPS = "ALL"


def claim_amount_distribution(claims: DataFrame, by: str = "care_type",
                              value: str = "approved_amount") -> DataFrame:
    """Count, nulls, mean, sample deviation, min, exact quartiles, max and
    population skewness of ``value`` per ``by`` value plus one 'ALL' row."""
    both = (claims.select(F.col(by).alias("_g"), F.col(value).alias("_v"))
            .select(F.explode(F.array(
                F.struct(F.col("_g").alias("group"), F.col("_v").alias("x")),
                F.struct(F.lit(ALL_GROUPS).alias("group"), F.col("_v").alias("x")))).alias("_s"))
            .select("_s.group", "_s.x"))
    x = F.col("x").cast("double")
    moments = both.groupBy("group").agg(
        F.count("x").alias("n"),
        F.sum(F.col("x").isNull().cast("int")).cast("bigint").alias("n_null"),
        F.sum("x").alias("_sum"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        F.skewness(x).alias("_skew"))
    quart = exact_quantiles(both, ["group"], "x", QUARTILES).withColumnRenamed("group", "_qg")
    out = moments.join(quart, F.col("group").eqNullSafe(F.col("_qg")), "left").drop("_qg")
    skew = F.when((F.col("n") >= 2) & (F.col("max") > F.col("min")), F.col("_skew"))
    return out.select(F.col("group").alias(by), "n", "n_null",
                      F.try_divide(F.col("_sum").cast("double"), F.col("n").cast("double")).alias("mean"),
                      "std", "min", "q1", "median", "q3", "max", skew.alias("skewness"))


def approx_amount_quantiles(claims: DataFrame, by: str = "care_type", value: str = "approved_amount",
                            probs: dict[str, float] = UPPER_PERCENTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group; each is an actual value whose rank
    is within n/accuracy of the exact rank."""
    x = F.col(value).cast("double")
    q = F.percentile_approx(x, list(probs.values()), accuracy)
    g = claims.groupBy(by).agg(F.count(x).alias("n"), q.alias("_q"))
    return g.select(by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def approx_monthly_claimants(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact monthly frequency with a HyperLogLog++ estimate of distinct claimants."""
    return (claims.filter(F.col("admit_ts").isNotNull())
                  .groupBy(claim_month("admit_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("frequency"),
                       F.approx_count_distinct("policy_id", rsd).cast("double").alias("claimants_approx")))


def log_claim_amounts(claims: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """ln(1 + amount) per claim row; null stays null and amounts at or below
    -1 give null.  ``expm1`` inverts it."""
    columns = columns or {"approved_amount": "log_approved", "hospital_cost": "log_cost"}
    logs = [F.when(F.col(c) > -1, F.log1p(F.col(c).cast("double"))).alias(name)
            for c, name in columns.items()]
    return claims.select("claim_id", *columns.keys(), *logs)


def robust_scale(df: DataFrame, columns: Sequence[str], key: Sequence[str],
                 suffix: str = "_scaled") -> DataFrame:
    """(x - median) / (q3 - q1) per column, quartiles exact and interpolated,
    an interquartile range of 0 replaced by 1."""
    stats = {}
    for c in columns:
        # Three numbers per column come back to the driver; the rows never do.
        q = exact_quantiles(df, [], c, QUARTILES).first()
        iqr = (q["q3"] - q["q1"]) if q is not None and q["q3"] is not None else None
        stats[c] = (q["median"] if q is not None else None, 1.0 if not iqr else iqr)
    scaled = [((F.col(c).cast("double") - F.lit(med)) / F.lit(iqr)).alias(f"{c}{suffix}")
              for c, (med, iqr) in stats.items()]
    return df.select(*key, *scaled)


def policy_totals(claims: DataFrame) -> DataFrame:
    """Per non-null policy number: approved and cost totals (0 if none) and rows."""
    return (claims.filter(F.col("policy_id").isNotNull())
                  .groupBy("policy_id")
                  .agg(F.coalesce(F.sum("approved_amount"), F.lit(0)).cast("double").alias("total_amount"),
                       F.coalesce(F.sum("hospital_cost"), F.lit(0)).cast("double").alias("total_cost"),
                       F.count(F.lit(1)).cast("double").alias("n_claims")))


def demographic_profile(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Policies, claims and approved totals per gender, plan and age band."""
    attrs = resolve_policy_attributes(policies, ["gender", "plan_code", "birth_raw", "effective_raw"])
    attrs = attrs.select("policy_id", "gender", "plan_code", age_band(
        age_years(parse_compact_date("birth_raw", "birth date"),
                  parse_compact_date("effective_raw", "policy start"))).alias("age_band"))
    per_policy = (claims.filter(F.col("policy_id").isNotNull())
                        .groupBy("policy_id")
                        .agg(F.count(F.lit(1)).alias("_claims"),
                             F.sum("approved_amount").alias("_amount")))
    joined = attrs.join(per_policy, "policy_id", "left")
    g = joined.groupBy("gender", "plan_code", "age_band").agg(
        F.count(F.lit(1)).alias("policies"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
    return g.withColumn("claims_per_policy", F.col("claims") / F.col("policies"))


def policy_interaction_terms(policies: DataFrame) -> DataFrame:
    """Category crosses and numeric products of policy attributes."""
    codes = label_codes(policies, ["gender", "plan_code"])
    base = policies.withColumn("age", age_years(parse_compact_date("birth_raw", "birth date"),
                                                parse_compact_date("effective_raw", "policy start")))
    coded = apply_label_codes(base, codes, ["gender", "plan_code"])
    return coded.select(
        "policy_id",
        F.concat(F.col("gender"), F.lit("_"), F.col("plan_code")).alias("gender_plan"),
        F.concat(F.col("plan_code"), F.lit("_"), F.col("domicile")).alias("plan_domicile"),
        "age",
        (F.col("age") * F.col("gender_code")).alias("age_x_gender"),
        (F.col("age") * F.col("plan_code_code")).alias("age_x_plan"))


def policy_age_bands(policies: DataFrame, edges: Sequence[float] | None = None) -> DataFrame:
    """Age at policy start and its band for each policy row."""
    age = age_years(parse_compact_date("birth_raw", "birth date"),
                    parse_compact_date("effective_raw", "policy start"))
    band = age_band("age") if edges is None else age_band("age", edges)
    return policies.select("policy_id", age.alias("age")).withColumn("age_band", band)
