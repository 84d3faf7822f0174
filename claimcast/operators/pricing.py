"""Prices and risks of policyholders: segment premiums, the tail of large claims, next year's cost per policy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.functions.columns import COVERAGE_BY_PLAN, DAYS_PER_YEAR, age_band, age_years, clamp_non_negative, parse_compact_date
from claimcast.operators.actuarial import policy_covers
from claimcast.operators.experience import MONEY
from claimcast.operators.models import RidgeParams, fit_ridge, model_scorer
from claimcast.operators.policies import resolve_policy_attributes
from claimcast.operators.ranking import positions_within_groups
from claimcast.operators.timelines import KNOWN_FROM, KNOWN_UNTIL
from claimcast.session import ensure_checkpoint_dir

SEGMENT_COLUMNS = ["plan_code", "gender", "age_band"]
GENDERS = ("F", "M")


# ---- segments ----

def segment_experience(policies: DataFrame, ends: DataFrame, claims: DataFrame,
                       first_day: dt.date = KNOWN_FROM, last_day: dt.date = KNOWN_UNTIL) -> DataFrame:
    """Policy-years, claims and approved amount on covered days, per plan, gender and age band at start.

    Attributes in which a policy's rows disagree are null, and null is a level.  Claims are
    added up per policy and day before they meet the policies.
    """
    after = F.lit(last_day + dt.timedelta(days=1))
    own = policies.filter("policy_id IS NOT NULL")
    births = own.groupBy("policy_id").agg(F.min(parse_compact_date("birth_raw", "birth date")).alias("birth"))
    covers = (policy_covers(policies, ends)
              .withColumn("from_day", F.greatest("start", F.lit(first_day))).withColumn("to_day", F.least("end", after))
              .withColumn("days", F.datediff("to_day", "from_day")).filter("days > 0"))
    daily = (claims.filter("policy_id IS NOT NULL AND admit_ts IS NOT NULL").groupBy("policy_id", F.to_date("admit_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("claims"), F.sum("approved_amount").alias("amount")))
    covered = (daily.join(covers.select("policy_id", "from_day", "to_day"), "policy_id").filter("day >= from_day AND day < to_day")
               .groupBy("policy_id").agg(F.sum("claims").alias("claims"), F.sum("amount").alias("amount")))
    return (covers.join(resolve_policy_attributes(own, ["plan_code", "gender"]), "policy_id").join(births, "policy_id").join(covered, "policy_id", "left")
            .groupBy("plan_code", "gender", age_band(age_years("birth", "start")).alias("age_band"))
            .agg((F.sum("days") / DAYS_PER_YEAR).alias("exposure"), F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount")))


def balance_margins(levels: list[np.ndarray], weight: np.ndarray, actual: np.ndarray, most_rounds: int = 20_000) -> np.ndarray:
    """``weight`` times one factor per level of each attribute, such that sums equal those of
    ``actual`` within every level.

    Each round sets the factors of one attribute after another to what its own sums ask for.
    """
    expected = weight.astype(float)
    wanted = [np.bincount(codes, actual) for codes in levels]
    for _ in range(most_rounds):
        worst = 0.0
        for codes, sums in zip(levels, wanted, strict=True):
            held = np.bincount(codes, expected, len(sums))
            factor = np.divide(sums, held, out=np.zeros_like(held), where=held > 0)
            worst = max(worst, np.abs(held - sums).max(initial=0))
            expected = expected * factor[codes]
        if worst <= 1e-12 * actual.sum():
            break
    return expected


def segment_premiums(segments: DataFrame) -> DataFrame:
    """``segments`` with expected claims and amount from one factor per level, and the premium per policy-year.

    A segment with few policies so borrows from all others of its plan, gender and age.  The
    balancing sees one row per combination of levels, however many policies there are.
    """
    cells = segments.toPandas()
    levels = [pd.factorize(cells[c], use_na_sentinel=False)[0] for c in SEGMENT_COLUMNS]
    exposure = cells["exposure"].to_numpy(float)
    rows = [(*(None if pd.isna(v) else v for v in row[:3]), *row[3:], float(n), float(cost)) for row, n, cost in zip(
        cells.itertuples(index=False, name=None), balance_margins(levels, exposure, cells["claims"].to_numpy(float)),
        balance_margins(levels, exposure, cells["amount"].astype(float).to_numpy()), strict=True)]
    schema = (f"plan_code string, gender string, age_band string, exposure double, claims bigint, amount {MONEY}, "
              "expected_claims double, expected_amount double")
    return (segments.sparkSession.createDataFrame(rows, schema)
            .withColumn("severity", F.try_divide("expected_amount", "expected_claims"))
            .withColumn("risk_premium", F.col("expected_amount") / F.col("exposure")))


# ---- large claims ----

def with_group_values(amounts: DataFrame, groups: DataFrame) -> DataFrame:
    """``amounts`` (whole, care_type) with the values of their group, or without a row where it has none.

    ``groups`` (g_whole, g_type) holds one row per care type and one for all.  It is broadcast,
    because a shuffle by group would send every amount of the table to one task.
    """
    return amounts.join(F.broadcast(groups), (F.col("whole") == F.col("g_whole")) & F.col("care_type").eqNullSafe(F.col("g_type")))


def large_claim_tail(claims: DataFrame, share: float = 0.01) -> DataFrame:
    """Power-law tail of the largest approved amounts, per care type and for all.

    ``share`` of the amounts form the tail (Hill's estimator).  An approximate quantile with a
    guaranteed rank error cuts off the bulk first, so only about three times the tail is sorted.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    amounts = claims.filter("approved_amount > 0").distinct().select(
        F.explode(F.array(F.struct(F.lit(False).alias("whole"), "care_type"), F.struct(F.lit(True).alias("whole"), F.lit("ALL").alias("care_type")))).alias("_g"),
        F.col("approved_amount").cast("double").alias("amount")).select("_g.*", "amount").checkpoint()
    groups = amounts.groupBy("whole", "care_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", max(0.0, 1 - 3 * share), 10_000).alias("floor"))
    groups = groups.select(F.col("whole").alias("g_whole"), F.col("care_type").alias("g_type"), "n",
                           F.floor(F.col("n") * share + 1e-9).alias("k"), "floor").checkpoint()
    large = with_group_values(amounts, groups.filter("k > 0")).filter("amount >= floor").select("whole", "care_type", "amount", "k")
    ranked = positions_within_groups(large, ["whole", "care_type"], [F.desc("amount")], "above").filter("above <= k").checkpoint()
    limits = ranked.filter("above = k").select(F.col("whole").alias("g_whole"), F.col("care_type").alias("g_type"), F.col("amount").alias("threshold"))
    tails = (with_group_values(ranked.filter("above < k"), limits).groupBy("whole", "care_type").agg(
        F.max("threshold").alias("threshold"), F.sum(F.log(F.col("amount") / F.col("threshold"))).alias("logs"),
        F.avg(F.col("amount") - F.col("threshold")).alias("mean_excess")))
    index = F.try_divide(F.col("k").cast("double"), "logs")

    def exceeded_once_in(m: int) -> Column:
        return (F.col("threshold") * F.pow(m * F.col("k") / F.col("n"), 1 / F.col("tail_index"))).alias(f"one_in_{m}")

    same = (F.col("whole") == F.col("g_whole")) & F.col("care_type").eqNullSafe(F.col("g_type"))
    return groups.join(tails, same, "left").withColumn("tail_index", index).select(
        F.col("g_type").alias("care_type"), "n", "threshold", "tail_index", "mean_excess", exceeded_once_in(1000), exceeded_once_in(10_000))


# ---- policies ----

def _year_after(day: dt.date, years: int = 1) -> dt.date:
    return day.replace(year=day.year + years)


def policy_risk(policies: DataFrame, claims: DataFrame, cutoff: dt.date = dt.date(2024, 8, 1), params: RidgeParams = RidgeParams()) -> DataFrame:
    """Expected claim cost of each policy in the year from ``cutoff`` on, its rank, and the actual cost.

    The model is trained one year earlier, with only what was known then, and scores every
    policy with what is known at ``cutoff``.  Claims are read once for both dates.
    """
    before, after = _year_after(cutoff, -1), _year_after(cutoff)
    day, amount = F.to_date("admit_ts"), F.col("approved_amount")

    def within(start: dt.date | None, end: dt.date) -> Column:
        return (day < F.lit(end)) & (F.lit(True) if start is None else day >= F.lit(start))

    def history(at: dt.date, name: str) -> list[Column]:
        year, older = within(_year_after(at, -1), at), within(None, _year_after(at, -1))
        return [F.sum(F.when(year, amount)).cast("double").alias(f"{name}_cost"), F.count(F.when(year, 1)).cast("double").alias(f"{name}_claims"),
                F.sum(F.when(older, amount)).cast("double").alias(f"{name}_older_cost"), F.count(F.when(older, 1)).cast("double").alias(f"{name}_older_claims")]

    costs = claims.filter("policy_id IS NOT NULL AND admit_ts IS NOT NULL").groupBy("policy_id").agg(
        *history(before, "then"), *history(cutoff, "now"), F.sum(F.when(within(before, cutoff), amount)).cast("double").alias("next_cost"),
        F.sum(F.when(within(cutoff, after), amount)).cast(MONEY).alias("actual_cost"))
    known = resolve_policy_attributes(policies.filter("policy_id IS NOT NULL"), ["plan_code", "gender", "birth_raw", "effective_raw"])
    ensure_checkpoint_dir(policies.sparkSession)
    table = known.join(costs, "policy_id", "left").checkpoint()

    def features(at: dt.date, name: str) -> list[Column]:
        start, birth = parse_compact_date("effective_raw", "policy start"), parse_compact_date("birth_raw", "birth date")
        age, held = age_years(birth, F.lit(at)), F.datediff(F.lit(at), start) / DAYS_PER_YEAR
        flags = {f"plan_{p}": F.col("plan_code") == p for p in COVERAGE_BY_PLAN} | {f"gender_{g}": F.col("gender") == g for g in GENDERS}
        flags |= {"age_known": age.isNotNull(), "started": held > 0}
        values = {c: F.col(f"{name}_{c}") for c in ("cost", "claims", "older_cost", "older_claims")} | {"age": age, "held": F.greatest(held, F.lit(0.0))}
        values |= {c: flag.cast("double") for c, flag in flags.items()}
        return [F.coalesce(v, F.lit(0.0)).alias(c.replace("-", "_")) for c, v in values.items()]

    train = table.select(*features(before, "then"), F.coalesce("next_cost", F.lit(0.0)).alias("next_cost"))
    names = [c for c in train.columns if c != "next_cost"]
    if table.isEmpty():
        scored = table.select("policy_id", F.lit(0.0).alias("predicted_cost"), "actual_cost")
    else:
        now = table.select("policy_id", "actual_cost", *features(cutoff, "now"))
        scored = model_scorer(fit_ridge(train, names, ["next_cost"], params), names)(now).select(
            "policy_id", clamp_non_negative("pred_next_cost").alias("predicted_cost"), "actual_cost")
    ranked = positions_within_groups(scored, [], [F.desc("predicted_cost"), F.asc("policy_id")], "above")
    return ranked.select("policy_id", "predicted_cost", (F.col("above") + 1).alias("risk_rank"),
                         F.coalesce("actual_cost", F.lit(0)).cast(MONEY).alias("actual_cost"))
