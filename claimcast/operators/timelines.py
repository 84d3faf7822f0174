"""Claims over time: hospital episodes, versions of a claim, and the days until a first claim."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.columns import INPATIENT_CODE, stay_days
from claimcast.operators.actuarial import policy_covers
from claimcast.operators.deliveries import COMPARED_COLUMNS
from claimcast.operators.experience import MONEY
from claimcast.operators.policies import resolve_policy_attributes

KNOWN_FROM, KNOWN_UNTIL = dt.date(2022, 1, 1), dt.date(2025, 7, 31)


def _merge_stays(stays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join stays of equal ``keys`` that overlap or touch; columns start, end, stays, amount."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = stays.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
    numbered = marked.withColumn("episode", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "episode").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("stays").alias("stays"), F.sum("amount").cast(MONEY).alias("amount"))


def claim_episodes(claims: DataFrame) -> DataFrame:
    """Inpatient stays of one policy that overlap or touch, merged into episodes.

    Stays need a policy and both times in order; exactly repeated rows count once.  Stays
    are merged per day of admission first.  The more stays a policy has, the more of them
    merge there, so the second pass over the whole policy stays small for group policies too.
    """
    stays = claims.filter((F.col("care_type") == INPATIENT_CODE) & F.col("policy_id").isNotNull() & (F.col("discharge_ts") >= F.col("admit_ts")))
    single = stays.distinct().select(
        "policy_id", F.to_date("admit_ts").alias("day"), F.col("admit_ts").alias("start"), F.col("discharge_ts").alias("end"),
        F.lit(1).cast("bigint").alias("stays"), F.coalesce("approved_amount", F.lit(0)).alias("amount"))
    episodes = _merge_stays(_merge_stays(single, ["policy_id", "day"]), ["policy_id"])
    last_end = F.lag("end").over(Window.partitionBy("policy_id").orderBy("start"))
    return episodes.select(
        "policy_id", F.col("start").alias("episode_start"), F.col("end").alias("episode_end"), "stays",
        F.col("amount").alias("approved_amount"), stay_days(last_end, "start").alias("days_since_last"))


def claim_versions(first: DataFrame, later: DataFrame) -> DataFrame:
    """Every version of each claim with the time it was valid, from two deliveries.

    A row tells what was known from its ``submitted_ts`` on.  Of rows with the same claim and
    time, ``later`` wins, then the largest row.  A row that changes nothing starts no version.
    ``valid_to`` is null for the current version.
    """
    rows = first.withColumn("delivery", F.lit(0)).unionByName(later.withColumn("delivery", F.lit(1)))
    told = rows.groupBy("claim_id", "submitted_ts").agg(F.max(F.struct("delivery", *COMPARED_COLUMNS)).alias("row"))
    content = told.select("claim_id", F.col("submitted_ts").alias("valid_from"), F.struct(*(f"row.{c}" for c in COMPARED_COLUMNS)).alias("row"))
    in_time = Window.partitionBy("claim_id").orderBy("valid_from")
    # The first version has no row before it; its own columns may all be null.
    changed = content.withColumn("same", F.coalesce(F.lag("row").over(in_time).eqNullSafe(F.col("row")), F.lit(False))).filter("not same")
    return changed.select("claim_id", "row.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def claims_known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The claim table as it was known at ``moment``: one row per claim submitted by then."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def first_claim_curve(policies: DataFrame, ends: DataFrame, claims: DataFrame,
                      first_day: dt.date = KNOWN_FROM, last_day: dt.date = KNOWN_UNTIL) -> DataFrame:
    """Share of policies without a claim by days since their start, per plan (Kaplan-Meier).

    Policies that start from ``first_day`` on are watched until their first claim, but only
    before their end and up to ``last_day``; those without a claim by then are censored, not
    counted as claim-free forever.  Policies are counted per plan and last watched day, so
    the running figures need one row per day.
    """
    plans = resolve_policy_attributes(policies.filter("policy_id IS NOT NULL"), ["plan_code"])
    covers = policy_covers(policies, ends).filter(F.col("start").between(F.lit(first_day), F.lit(last_day))).withColumn(
        "last", F.least(F.date_sub("end", 1), F.lit(last_day)))
    days = claims.select(F.col("policy_id").alias("claimant"), F.to_date("admit_ts").alias("day")).distinct()
    claimed = (covers.join(days, (F.col("claimant") == F.col("policy_id")) & F.col("day").between(F.col("start"), F.col("last")))
               .groupBy("policy_id").agg(F.min("day").alias("first_claim")))
    watched = covers.join(claimed, "policy_id", "left").join(plans, "policy_id").select(
        "plan_code", F.datediff(F.coalesce("first_claim", "last"), "start").alias("day"), F.col("first_claim").isNotNull().cast("bigint").alias("claimed"))
    counts = watched.groupBy("plan_code", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("claimed").alias("first_claims"))
    by_day = Window.partitionBy("plan_code").orderBy("day")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))).filter("first_claims > 0")
    left = 1 - F.col("first_claims") / F.col("at_risk")
    return at_risk.select("plan_code", "day", "at_risk", "first_claims",
                          F.product(left).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("claim_free"))
