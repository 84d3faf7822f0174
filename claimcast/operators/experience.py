"""Claim experience roll-ups: per policy, per month, per segment and month.

Money stays decimal until it is summed, so totals do not depend on the
order in which partitions are combined; averages are the exact sum divided
by the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.columns import (
    CASHLESS_CODE,
    INPATIENT_CODE,
    claim_month,
    flag_equals,
    icd_category,
    parse_payment_ts,
    safe_ratio,
    stay_days,
)
from claimcast.operators.policies import resolve_policy_attributes

MONEY = "decimal(28,2)"


def prepare_claims(claims: DataFrame) -> DataFrame:
    """Per claim row: month of admission, its year and month number, stay
    length, cashless and inpatient flags, diagnosis category, payment date."""
    month = claim_month("admit_ts")
    return claims.select(
        "claim_id", "policy_id",
        month.alias("claim_month"),
        F.year(month).alias("claim_year"),
        F.month(month).alias("claim_month_num"),
        stay_days("admit_ts", "discharge_ts").alias("length_of_stay"),
        flag_equals("settlement", CASHLESS_CODE).alias("cashless_flag"),
        flag_equals("care_type", INPATIENT_CODE).alias("inpatient_flag"),
        icd_category("icd_code").alias("icd_category"),
        parse_payment_ts("paid_raw").alias("paid_ts"),
        "approved_amount", "hospital_cost")


def _zero(c: str, to: str = "double"):
    return F.coalesce(F.col(c).cast(to), F.lit(0).cast(to))


def policy_experience(claims: DataFrame) -> DataFrame:
    """Twelve claim measures per non-null policy number; missing results are 0."""
    stay = stay_days("admit_ts", "discharge_ts")
    g = (claims.filter(F.col("policy_id").isNotNull())
               .groupBy("policy_id")
               .agg(F.count(F.lit(1)).alias("total_claims"),
                    F.sum("approved_amount").alias("_amt_sum"),
                    F.count("approved_amount").alias("_amt_n"),
                    F.stddev_samp(F.col("approved_amount").cast("double")).alias("_amt_std"),
                    F.min("approved_amount").alias("_amt_min"),
                    F.max("approved_amount").alias("_amt_max"),
                    F.sum("hospital_cost").alias("_cost_sum"),
                    F.count("hospital_cost").alias("_cost_n"),
                    F.sum(stay).alias("_los_sum"),
                    F.count(stay).alias("_los_n"),
                    F.avg(flag_equals("care_type", INPATIENT_CODE)).alias("_ip"),
                    F.avg(flag_equals("settlement", CASHLESS_CODE)).alias("_cash")))
    return g.select(
        "policy_id", "total_claims",
        _zero("_amt_sum").alias("total_claim_amount"),
        safe_ratio("_amt_sum", "_amt_n").alias("avg_claim_amount"),
        _zero("_amt_std").alias("std_claim_amount"),
        _zero("_amt_min").alias("min_claim"),
        _zero("_amt_max").alias("max_claim"),
        _zero("_cost_sum").alias("total_hospital_cost"),
        safe_ratio("_cost_sum", "_cost_n").alias("avg_hospital_cost"),
        _zero("_los_sum").alias("total_los"),
        safe_ratio("_los_sum", "_los_n").alias("avg_los"),
        _zero("_ip").alias("inpatient_ratio"),
        _zero("_cash").alias("cashless_ratio"))


def _finish_monthly(df: DataFrame, keys: Sequence[str], with_cost: bool = True,
                    with_claimants: bool = True) -> DataFrame:
    cols = [*keys, "month", F.col("frequency").cast("bigint").alias("frequency"),
            F.coalesce(F.col("total_amount"), F.lit(0)).cast(MONEY).alias("total_amount")]
    if with_cost:
        cols.append(F.coalesce(F.col("hospital_cost"), F.lit(0)).cast(MONEY).alias("hospital_cost"))
    if with_claimants:
        cols.append(F.col("claimants").cast("bigint").alias("claimants"))
    cols.append(safe_ratio(F.coalesce(F.col("total_amount"), F.lit(0)), "frequency").alias("severity"))
    return df.select(*cols)


def monthly_experience(claims: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, admission month): frequency (rows, repeats counted), approved
    and hospital-cost totals, distinct claimants and severity = total / frequency.

    ``keys`` are claim columns such as ``care_type``.  Spark plans the distinct
    count as a partial aggregation on (keys, month, policy_id) first, so a
    policy holding many claims costs one partial row per task.
    """
    month = claim_month("admit_ts")
    g = (claims.filter(F.col("admit_ts").isNotNull())
               .groupBy(*keys, month.alias("month"))
               .agg(F.count(F.lit(1)).alias("frequency"),
                    F.sum("approved_amount").alias("total_amount"),
                    F.sum("hospital_cost").alias("hospital_cost"),
                    F.count_distinct("policy_id").alias("claimants")))
    return _finish_monthly(g, keys)


def policy_month_totals(claims: DataFrame) -> DataFrame:
    """Claims pre-aggregated to one row per (policy_id, month).

    This is the combine step before any join to the policy table: the join
    then sees at most one row per policy and month, however many claims a
    group policy holds.
    """
    month = claim_month("admit_ts")
    return (claims.filter(F.col("admit_ts").isNotNull())
                  .groupBy("policy_id", month.alias("month"))
                  .agg(F.count(F.lit(1)).alias("frequency"),
                       F.sum("approved_amount").alias("total_amount"),
                       F.sum("hospital_cost").alias("hospital_cost")))


def monthly_experience_by_policy_attribute(claims: DataFrame, policies: DataFrame,
                                           attribute: str) -> DataFrame:
    """Monthly experience per agreed policy attribute (such as ``plan_code``).

    A claim whose policy rows disagree, whose policy is unknown or whose
    policy number is null falls into the null group.
    """
    per_policy = policy_month_totals(claims)
    attrs = resolve_policy_attributes(policies, [attribute])
    joined = per_policy.join(attrs, "policy_id", "left")
    g = (joined.groupBy(attribute, "month")
               .agg(F.sum("frequency").alias("frequency"),
                    F.sum("total_amount").alias("total_amount"),
                    F.sum("hospital_cost").alias("hospital_cost"),
                    F.count("policy_id").alias("claimants")))
    return _finish_monthly(g, [attribute])


def fill_calendar(monthly: DataFrame, keys: Sequence[str], zero_cols: dict[str, str]) -> DataFrame:
    """Insert every missing calendar month between each series' first and last
    month, with the given columns set to zero of their type.

    The calendar is built per series from its (min, max) months, so its size
    is series x months, independent of the claim volume.
    """
    keys = list(keys)
    bounds = monthly.groupBy(*keys).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    calendar = bounds.select(*[F.col(k).alias(f"_cal_{k}") for k in keys],
                             F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                             .alias("_cal_month"))
    on = ([F.col(f"_cal_{k}").eqNullSafe(F.col(k)) for k in keys]
          + [F.col("_cal_month") == F.col("month")])
    joined = calendar.join(monthly, on, "left")
    out = [F.col(f"_cal_{k}").alias(k) for k in keys] + [F.col("_cal_month").alias("month")]
    for c in monthly.columns:
        if c in keys or c == "month":
            continue
        if c in zero_cols:
            out.append(F.coalesce(F.col(c), F.lit(0).cast(zero_cols[c])).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def monthly_targets(claims: DataFrame) -> DataFrame:
    """The three model targets per admission month, as doubles."""
    m = monthly_experience(claims)
    return m.select("month", F.col("frequency").cast("double").alias("frequency"),
                    "severity", F.col("total_amount").cast("double").alias("total_amount"))


def monthly_targets_by_attribute(claims: DataFrame, policies: DataFrame, attribute: str) -> DataFrame:
    m = monthly_experience_by_policy_attribute(claims, policies, attribute)
    return m.select(attribute, "month", F.col("frequency").cast("double").alias("frequency"),
                    "severity", F.col("total_amount").cast("double").alias("total_amount"))


def monthly_claim_mix(claims: DataFrame) -> DataFrame:
    """Per month: claims, inpatient and cashless shares, mean stay, negative stays."""
    stay = stay_days("admit_ts", "discharge_ts")
    return (claims.filter(F.col("admit_ts").isNotNull())
                  .groupBy(claim_month("admit_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("claims"),
                       F.avg(flag_equals("care_type", INPATIENT_CODE)).alias("inpatient_share"),
                       F.avg(flag_equals("settlement", CASHLESS_CODE)).alias("cashless_share"),
                       F.avg(stay).alias("mean_stay"),
                       F.sum((stay < 0).cast("int")).cast("bigint").alias("negative_stays")))


def diagnosis_category_monthly(claims: DataFrame) -> DataFrame:
    """Monthly frequency, approved total and severity per diagnosis category."""
    g = (claims.filter(F.col("admit_ts").isNotNull())
               .groupBy(icd_category("icd_code").alias("category"),
                        claim_month("admit_ts").alias("month"))
               .agg(F.count(F.lit(1)).alias("frequency"),
                    F.sum("approved_amount").alias("total_amount")))
    return _finish_monthly(g, ["category"], with_cost=False, with_claimants=False)


def payment_lag_by_month(claims: DataFrame) -> DataFrame:
    """Per admission month: paid, pending and unknown claims and days to pay."""
    paid_ts = parse_payment_ts("paid_raw")
    days = F.datediff(F.to_date(paid_ts), F.to_date("admit_ts"))
    pending = F.col("paid_raw").eqNullSafe(F.lit("pending"))
    return (claims.filter(F.col("admit_ts").isNotNull())
                  .groupBy(claim_month("admit_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("claims"),
                       F.count(paid_ts).alias("paid"),
                       F.sum(pending.cast("int")).cast("bigint").alias("pending"),
                       F.sum((paid_ts.isNull() & ~pending).cast("int")).cast("bigint").alias("unknown"),
                       F.avg(days).alias("mean_days_to_pay"),
                       F.max(days).cast("int").alias("max_days_to_pay")))


def dataset_summary(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row: policy and claim row counts, first and last claim month and
    the number of distinct claim months.

    Both inputs are tagged and stacked so a single aggregation produces the
    row; no join is needed.
    """
    month = claim_month("admit_ts")
    stacked = (claims.select(F.lit(0).alias("_p"), F.lit(1).alias("_c"), month.alias("_m"))
               .unionByName(policies.select(F.lit(1).alias("_p"), F.lit(0).alias("_c"),
                                            F.lit(None).cast("date").alias("_m"))))
    return stacked.agg(F.sum("_p").cast("bigint").alias("policy_rows"),
                       F.sum("_c").cast("bigint").alias("claim_rows"),
                       F.min("_m").alias("first_month"), F.max("_m").alias("last_month"),
                       F.count_distinct("_m").alias("n_months"))


def yearly_experience_by_coverage(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims, approved total, claimants and severity per coverage region and year."""
    from claimcast.functions.columns import coverage_region
    attrs = resolve_policy_attributes(policies, ["plan_code"])
    per_policy = (claims.filter(F.col("admit_ts").isNotNull())
                        .groupBy("policy_id", F.year("admit_ts").alias("claim_year"))
                        .agg(F.count(F.lit(1)).alias("claims"),
                             F.sum("approved_amount").alias("total_amount")))
    joined = per_policy.join(attrs, "policy_id", "left").withColumn("coverage",
                                                                     coverage_region("plan_code"))
    g = (joined.groupBy("coverage", "claim_year")
               .agg(F.sum("claims").alias("claims"), F.sum("total_amount").alias("total_amount"),
                    F.count("policy_id").alias("claimants")))
    total = F.coalesce(F.col("total_amount"), F.lit(0)).cast(MONEY)
    return g.select("coverage", F.col("claim_year").cast("int").alias("claim_year"),
                    F.col("claims").cast("bigint").alias("claims"), total.alias("total_amount"),
                    F.col("claimants").cast("bigint").alias("claimants"),
                    safe_ratio(total, "claims").alias("severity"))


def top_diagnosis_categories(claims: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest approved totals in each admission year."""
    g = (claims.filter(F.col("admit_ts").isNotNull())
               .groupBy(F.year("admit_ts").alias("claim_year"),
                        icd_category("icd_code").alias("category"))
               .agg(F.count(F.lit(1)).alias("claims"),
                    F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(MONEY).alias("total_amount")))
    w = Window.partitionBy("claim_year").orderBy(F.desc("total_amount"), F.asc("category"))
    return (g.withColumn("rank", F.row_number().over(w))
             .filter(F.col("rank") <= k)
             .select(F.col("claim_year").cast("int"), F.col("rank").cast("int"), "category",
                     "claims", "total_amount"))


def high_risk_policies(claims: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` policies with the largest approved totals (ties by policy id).

    A global top-k: each task keeps its own best ``k`` and only those are
    merged, so the final sort sees at most tasks x ``k`` rows.
    """
    per_policy = (claims.filter(F.col("policy_id").isNotNull())
                        .groupBy("policy_id")
                        .agg(F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(MONEY)
                             .alias("total_amount"),
                             F.count(F.lit(1)).alias("total_claims")))
    top = per_policy.orderBy(F.desc("total_amount"), F.asc("policy_id")).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc("policy_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "policy_id",
                      "total_amount", "total_claims")


def policy_claim_count_distribution(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """How many policies made 0, 1, 2, ... claims, and their share."""
    ids = policies.select("policy_id").distinct()
    counts = (claims.filter(F.col("policy_id").isNotNull())
                    .groupBy("policy_id").agg(F.count(F.lit(1)).alias("n")))
    per_policy = ids.join(counts, "policy_id", "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_claims"))
    dist = per_policy.groupBy("n_claims").agg(F.count(F.lit(1)).alias("policies"))
    total = F.sum("policies").over(Window.partitionBy())
    return dist.select("n_claims", "policies", (F.col("policies") / total).alias("share"))


def length_of_stay_distribution(claims: DataFrame) -> DataFrame:
    """Claims per care type and stay length (null a value), with the share of
    the care type's rows."""
    g = (claims.groupBy("care_type", stay_days("admit_ts", "discharge_ts").alias("stay_days"))
               .agg(F.count(F.lit(1)).alias("claims")))
    total = F.sum("claims").over(Window.partitionBy("care_type"))
    return g.select("care_type", "stay_days", "claims", (F.col("claims") / total).alias("share"))


def claim_development_triangle(claims: DataFrame) -> DataFrame:
    """Paid claims by admission month and development lag in months.

    A claim counts as paid in the month of its parseable payment date; its
    approved amount is taken as the paid amount.  Cumulative columns run
    over the lags of each admission month, the layout chain-ladder reserve
    methods start from.  The running window is partitioned by admission
    month, so each window holds at most one row per lag.
    """
    paid_ts = parse_payment_ts("paid_raw")
    month = claim_month("admit_ts")
    lag = F.months_between(F.trunc(F.to_date(paid_ts), "month"), month).cast("int")
    g = (claims.filter(F.col("admit_ts").isNotNull() & paid_ts.isNotNull())
               .groupBy(month.alias("month"), lag.alias("lag_months"))
               .agg(F.count(F.lit(1)).alias("paid_claims"),
                    F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(MONEY).alias("paid_amount")))
    running = Window.partitionBy("month").orderBy("lag_months").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return g.select("month", "lag_months", "paid_claims", "paid_amount",
                    F.sum("paid_claims").over(running).cast("bigint").alias("cumulative_claims"),
                    F.sum("paid_amount").over(running).cast(MONEY).alias("cumulative_amount"))
