"""Exposure, reserves and the explained variance of policy attributes.

All three reduce policies, claims and payments to small tables of months or
attribute groups first; what follows runs on those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.columns import claim_month, parse_compact_date
from claimcast.operators.experience import MONEY
from claimcast.operators.policies import resolve_policy_attributes
from claimcast.session import ensure_checkpoint_dir

SIGNAL_FEATURES = {"gender": ("gender",), "plan_code": ("plan_code",), "domicile": ("domicile",),
                   "gender*plan_code": ("gender", "plan_code"), "domicile*plan_code": ("domicile", "plan_code")}


def policy_covers(policies: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per policy that is ever in force: policy_id, start, end (first day without cover, or null)."""
    starts = policies.filter("policy_id IS NOT NULL").groupBy("policy_id").agg(
        F.min(parse_compact_date("effective_raw", "policy start")).alias("start"))
    last = ends.groupBy("policy_id").agg(F.min(parse_compact_date("ended_raw", "policy end")).alias("end"))
    return starts.join(last, "policy_id", "left").filter("start IS NOT NULL AND (end IS NULL OR end > start)")


def policy_exposure(policies: DataFrame, ends: DataFrame, claims: DataFrame) -> DataFrame:
    """Policies in force, exposure and covered claims per calendar month with claims or between such months.

    Covered days are the days after each start less the days after each end, so policies are
    first counted per boundary day and never repeated per month.  Claims are counted per
    policy and day before they meet the policy table.
    """
    covers = policy_covers(policies, ends)
    first, last = claims.agg(F.min(claim_month("admit_ts")), F.max(claim_month("admit_ts"))).first()
    months = F.array().cast("array<date>") if first is None else F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))

    days = covers.select(F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("end").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))).alias("_d")).select("_d.*")
    days = days.filter("day IS NOT NULL").groupBy("day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    left = F.datediff(F.last_day("month"), F.greatest("day", "month")) + 1
    exposed = (days.withColumn("month", F.explode(months)).filter(F.col("day") <= F.last_day("month"))
               .groupBy("month").agg(
                   (F.sum("starts") - F.sum(F.when(F.col("day") <= F.col("month"), F.col("ends")).otherwise(0))).alias("in_force"),
                   F.sum((F.col("starts") - F.col("ends")) * left).alias("days")))

    daily = (claims.filter("admit_ts IS NOT NULL AND policy_id IS NOT NULL")
             .groupBy("policy_id", F.to_date("admit_ts").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    covered = (daily.join(covers, "policy_id").filter("day >= start AND (end IS NULL OR day < end)")
               .groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("n").alias("claims")))

    calendar = claims.sparkSession.range(1).select(F.explode(months).alias("month"))
    exposure = F.coalesce("days", F.lit(0)) / F.dayofmonth(F.last_day("month"))
    return (calendar.join(exposed, "month", "left").join(covered, "month", "left")
            .select("month", F.coalesce("in_force", F.lit(0)).cast("bigint").alias("in_force"),
                    exposure.cast("double").alias("exposure"), F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"))
            .withColumn("frequency", F.try_divide(F.col("claims").cast("double"), "exposure")))


def payment_triangle(claims: DataFrame, payments: DataFrame) -> DataFrame | None:
    """Amounts paid so far (``paid``) per admission month and age in months, and one month later (``next``).

    A claim's month is that of its earliest admission.  Repeated payment rows count once;
    payments without amount, date or admission are left out.  None without any payment.
    """
    spark = claims.sparkSession
    admitted = claims.filter("admit_ts IS NOT NULL").groupBy("claim_id").agg(claim_month(F.min("admit_ts")).alias("admit_month"))
    booked = (payments.distinct().filter("amount IS NOT NULL AND payment_date IS NOT NULL")
              .groupBy("claim_id", F.trunc("payment_date", "month").alias("paid_month")).agg(F.sum("amount").alias("amount")))
    ensure_checkpoint_dir(spark)
    cells = (booked.join(admitted, "claim_id").groupBy("admit_month", "paid_month")
             .agg(F.sum("amount").alias("amount")).checkpoint())
    first: dt.date | None = admitted.agg(F.min("admit_month")).first()[0]
    last: dt.date | None = cells.agg(F.max("paid_month")).first()[0]
    if first is None or last is None or last < first:
        return None

    def months_after(later, earlier):
        return F.months_between(later, earlier).cast("int")

    grid = (spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("admit_month"))
            .select("admit_month", F.explode(F.sequence(F.lit(0), months_after(F.lit(last), "admit_month"))).alias("age")))
    aged = cells.groupBy("admit_month", F.greatest(months_after("paid_month", "admit_month"), F.lit(0)).alias("age")).agg(
        F.sum("amount").alias("amount"))
    by_age = Window.partitionBy("admit_month").orderBy("age")
    return (grid.join(aged, ["admit_month", "age"], "left")
            .withColumn("paid", F.sum(F.coalesce("amount", F.lit(0))).over(by_age).cast(MONEY))
            .withColumn("next", F.lead("paid").over(by_age)).select("admit_month", "age", "paid", "next"))


def reserve_estimate(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount still to be paid per admission month, by chain ladder.

    Each development factor is the ratio of paid totals one month apart, over the admission
    months that are old enough.
    """
    triangle = payment_triangle(claims, payments)
    if triangle is None:
        return claims.sparkSession.createDataFrame([], f"admit_month date, paid {MONEY}, factor double, ultimate double, reserve double")
    steps = triangle.filter("next IS NOT NULL").groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("paid").cast("double")), F.lit(1.0)).alias("step"))
    # One row per month of age, so a single window over all of them is small.
    later = F.collect_list("step").over(Window.orderBy(F.desc("age")))
    factors = steps.select("age", F.aggregate(later, F.lit(1.0), lambda product, step: product * step).alias("factor"))
    ultimate = F.col("paid").cast("double") * F.col("factor")
    return (triangle.filter("next IS NULL").join(factors, "age", "left")
            .select("admit_month", "paid", F.coalesce("factor", F.lit(1.0)).alias("factor"))
            .select("*", ultimate.alias("ultimate"), (ultimate - F.col("paid").cast("double")).alias("reserve")))


def attribute_signal(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Share of the variance of log claim cost per policy that attributes explain, alone and crossed.

    Each policy counts once per feature and once in a group of all; sums of squares per group
    are combined afterwards, so policies are read once.
    """
    columns = sorted({c for group in SIGNAL_FEATURES.values() for c in group})
    cost = claims.filter("policy_id IS NOT NULL").groupBy("policy_id").agg(F.sum("approved_amount").cast("double").alias("cost"))
    each = (resolve_policy_attributes(policies.filter("policy_id IS NOT NULL"), columns).join(cost, "policy_id", "left")
            .withColumn("y", F.log1p(F.coalesce("cost", F.lit(0.0)))))

    def level(feature, group):
        values = [F.col(c) for c in group] + [F.lit(None).cast("string")] * (2 - len(group))
        return F.struct(F.lit(feature).alias("feature"), values[0].alias("a"), values[1].alias("b"))

    levels = F.array(level("", ()), *[level(f, g) for f, g in SIGNAL_FEATURES.items()])
    groups = (each.select("y", F.explode(levels).alias("_l")).groupBy("_l.feature", "_l.a", "_l.b")
              .agg(F.count(F.lit(1)).alias("n"), F.var_pop("y").alias("spread")))
    features = groups.groupBy("feature").agg(F.sum("n").alias("policies"), F.count(F.lit(1)).alias("groups"),
                                             F.sum(F.col("n") * F.col("spread")).alias("within"))
    # Six rows in all.
    whole = features.withColumn("total", F.max(F.when(F.col("feature") == "", F.col("within"))).over(Window.partitionBy()))
    explained = 1 - F.try_divide("within", "total")
    return (whole.filter("feature != ''").select("feature", "policies", "groups", explained.alias("explained"))
            .withColumn("adjusted", 1 - F.try_divide((1 - F.col("explained")) * (F.col("policies") - 1), F.col("policies") - F.col("groups"))))
