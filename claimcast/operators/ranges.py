"""Ranges around forecasts and reserves, and forecasts of several levels that add up."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.operators.actuarial import payment_triangle
from claimcast.operators.series import TARGETS
from claimcast.session import ensure_checkpoint_dir

LEAST_HISTORY = 24
SERIES_LAGS = (1, 2, 3, 12)


# ---- forecasts with their past errors ----

def _month_features(known: np.ndarray, month: int, year_part: int) -> list[float]:
    """Features of month number ``month`` from the values before it."""
    angle = 2 * np.pi * year_part / 12
    return [*(known[month - lag] for lag in SERIES_LAGS), known[month - 3:month].mean(), known[month - 12:month].mean(),
            np.sin(angle), np.cos(angle), float(month)]


def ridge_outlook(history: np.ndarray, first_month: int, horizon: int, penalty: float = 1.0) -> np.ndarray:
    """Recursive forecast of the months after ``history`` by ridge regression on scaled features.

    ``first_month`` is the calendar month (1 to 12) of the first value.  Negative values become 0.
    """
    start, size = max(SERIES_LAGS), len(history)
    rows = np.array([_month_features(history, t, first_month + t) for t in range(start, size)])
    center, spread = rows.mean(0), rows.std(0)
    spread[spread <= 1e-9 * np.abs(center)] = 1
    scaled, goal = (rows - center) / spread, history[start:]
    weights = np.linalg.solve(scaled.T @ scaled + penalty * np.eye(rows.shape[1]), scaled.T @ (goal - goal.mean()))
    known = np.concatenate([history, np.zeros(horizon)])
    for t in range(size, size + horizon):
        known[t] = max(0.0, goal.mean() + (np.array(_month_features(known, t, first_month + t)) - center) / spread @ weights)
    return known[size:]


def past_forecasts(series: DataFrame, targets: Sequence[str] = TARGETS, horizon: int = 5, penalty: float = 1.0) -> DataFrame:
    """Forecasts from every month with at least ``LEAST_HISTORY`` earlier ones, each by its own model.

    ``series`` is calendar-complete (month and targets).  One row per target, ``known`` months
    and horizon (from 1): month, value, and actual where the table has it.  The models are
    fitted in parallel, and each is given its own past only, so later months can't change it.
    """
    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [ridge_outlook(np.asarray(past, float), first.month, horizon, penalty).tolist() for past, first in zip(batch["past"], batch["first"], strict=True)]
            yield batch[["target", "known", "first"]].assign(values=values)

    long = series.select("month", F.explode(F.array(*(F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("x")) for t in targets))).alias("_t"))
    whole = long.groupBy("_t.target").agg(F.sort_array(F.collect_list(F.struct("month", "_t.x"))).alias("all")).filter(F.size("all") >= LEAST_HISTORY)
    dates = whole.select("target", "all", F.explode(F.sequence(F.lit(LEAST_HISTORY), F.size("all"))).alias("known"))
    pasts = dates.select("target", "known", F.col("all")[0]["month"].alias("first"), F.slice("all.x", F.lit(1), F.col("known")).alias("past"))
    found = pasts.repartition("target", "known").mapInPandas(forecast, "target string, known int, first date, values array<double>")
    rows = found.select("target", "known", "first", F.posexplode("values").alias("step", "value")).select(
        "target", "known", (F.col("step") + 1).alias("horizon"), F.add_months("first", F.col("known") + F.col("step")).alias("month"), "value")
    actual = long.select(F.col("month").alias("at"), F.col("_t.target").alias("of"), F.col("_t.x").alias("actual"))
    return rows.join(actual, (F.col("month") == F.col("at")) & (F.col("target") == F.col("of")), "left").drop("at", "of")


def forecast_ranges(forecasts: DataFrame, share: float = 0.8) -> DataFrame:
    """The latest forecasts of ``past_forecasts`` with a range that held ``share`` of the past errors.

    Errors are taken per target and horizon; without any, the range is null.
    """
    edge = (1 - share) / 2
    latest = forecasts.withColumn("last", F.max("known").over(Window.partitionBy("target"))).filter("known = last")
    error = F.col("actual") - F.col("value")
    errors = forecasts.filter("actual IS NOT NULL").groupBy("target", "horizon").agg(
        F.percentile(error, F.lit(edge)).alias("under"), F.percentile(error, F.lit(1 - edge)).alias("over"), F.count(F.lit(1)).alias("errors_used"))

    def bound(name: str):
        return F.when(F.col(name).isNotNull(), F.greatest(F.lit(0.0), F.col("value") + F.col(name)))

    return latest.select("target", "horizon", "month", "value").join(errors, ["target", "horizon"], "left").select(
        "month", "target", "value", bound("under").alias("low"), bound("over").alias("high"), F.coalesce("errors_used", F.lit(0)).cast("int").alias("errors_used"))


# ---- forecasts that add up ----

def smoothed_levels(monthly: DataFrame, keys: Sequence[str], targets: Sequence[str], alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed level of each series at the table's last month; months without a row count as 0."""
    last = monthly.agg(F.max("month")).first()[0]
    age = F.months_between(F.lit(last), F.col("month"))
    opening = F.col("month") == F.min("month").over(Window.partitionBy(*keys))
    weight = F.pow(F.lit(1 - alpha), age) * F.when(opening, 1.0).otherwise(alpha)
    weighted = monthly.select(*keys, *((weight * F.col(t).cast("double")).alias(t) for t in targets))
    return weighted.groupBy(*keys).agg(*(F.sum(t).alias(t) for t in targets))


def reconcile(bases: DataFrame) -> DataFrame:
    """``bases`` (level, plan_code, domicile, target, base) with the nearest values that add up.

    Segments add up to their plan and plans to the total; the sum of (value - base)**2 / base
    is least.  Seen from below, a plan with base P and segments of sum S weighs PS / (P + S);
    the total balances those weights with its own base, and every level below shares in
    proportion.  So a few sums replace a system of equations.
    """
    held = {name: F.col("level") == name for name in ("total", "plan", "segment")}
    plans = bases.filter(~held["total"]).groupBy("target", "plan_code").agg(
        F.coalesce(F.sum(F.when(held["plan"], F.col("base"))), F.lit(0.0)).alias("own"), F.coalesce(F.sum(F.when(held["segment"], F.col("base"))), F.lit(0.0)).alias("below"))
    plans = plans.withColumn("weight", F.coalesce(F.try_divide(F.col("own") * F.col("below"), F.col("own") + F.col("below")), F.lit(0.0)))
    totals = plans.groupBy("target").agg(F.sum("weight").alias("weights")).join(
        bases.filter(held["total"]).select("target", F.col("base").alias("whole")), "target")
    totals = totals.withColumn("value", F.coalesce(F.try_divide(3 * F.col("whole") * F.col("weights"), F.col("whole") + F.col("weights")), F.lit(0.0)))
    shared = plans.join(totals, "target").select(
        F.col("target").alias("of"), F.col("plan_code").alias("plan"), "below", F.coalesce(F.try_divide(F.col("weight") * F.col("value"), F.col("weights")), F.lit(0.0)).alias("plan_value"))
    tops = totals.select(F.col("target").alias("whole_of"), F.col("value").alias("total_value"))
    joined = (bases.join(shared, (F.col("target") == F.col("of")) & F.col("plan_code").eqNullSafe(F.col("plan")) & ~held["total"], "left")
              .join(tops, F.col("target") == F.col("whole_of"), "left"))
    value = (F.when(held["total"], F.col("total_value")).when(held["plan"], F.col("plan_value"))
             .otherwise(F.coalesce(F.try_divide(F.col("base") * F.col("plan_value"), F.col("below")), F.lit(0.0))))
    return joined.select(*bases.columns, value.alias("value"))


# ---- reserves ----

def _factors(paid: np.ndarray) -> np.ndarray:
    """Development factors of triangles (draw, admission month, age); the known part is the upper left."""
    size = paid.shape[1]
    steps = np.ones((len(paid), size))
    for age in range(size - 1):
        now, after = (paid[:, :size - 1 - age, a].sum(1) for a in (age, age + 1))
        steps[:, age] = np.divide(after, now, out=np.ones_like(now), where=now != 0)
    return steps


def _redraw(paid: np.ndarray, draws: np.ndarray, seed: int) -> np.ndarray:
    """Reserves per draw and admission month of triangles redrawn around the chain-ladder fit of ``paid``."""
    size = len(paid)
    known = np.add.outer(np.arange(size), np.arange(size)) < size
    steps = _factors(paid[None])[0]
    fitted = np.zeros((size, size))
    for row in range(size):
        last = size - 1 - row
        fitted[row, :last + 1] = paid[row, last] / np.cumprod(np.append(1, steps[:last][::-1]))[::-1]
    fitted = np.diff(fitted, axis=1, prepend=0)
    scale = np.sqrt(np.abs(fitted))
    used = known & (scale > 0)
    residuals = (np.diff(paid, axis=1, prepend=0)[used] - fitted[used]) / scale[used]
    freedom = max(residuals.size - 2 * size + 1, 1)
    noise = float(residuals @ residuals) / freedom
    residuals = (residuals - residuals.mean()) * np.sqrt(residuals.size / freedom) if residuals.size else np.zeros(1)
    reserves = np.zeros((len(draws), size))
    for place, draw in enumerate(draws):
        chance = np.random.default_rng([seed, int(draw)])
        again = np.where(known, fitted + chance.choice(residuals, (size, size)) * scale, 0).cumsum(1)
        factors = _factors(again[None])[0]
        for row in range(1, size):
            last = size - 1 - row
            ahead = np.diff(again[row, last] * np.cumprod(np.append(1, factors[last:-1])))
            mean = np.abs(ahead)
            # Payments still to come vary as well, with the spread that the residuals show.
            drawn = chance.gamma(np.maximum(mean / noise, 1e-12), noise) if noise > 0 else mean
            reserves[place, row] = (np.sign(ahead) * np.where(mean > 0, drawn, 0)).sum()
    return reserves


def reserve_ranges(claims: DataFrame, payments: DataFrame, draws: int = 2000, share: float = 0.8, seed: int = 7) -> DataFrame:
    """Chain-ladder reserve per admission month and in all (null month), with mean and range over redrawn triangles.

    Every draw has a seed of its own, so reruns agree however Spark deals the draws to tasks.
    The triangle has one cell per two months, whatever the number of claims.
    """
    spark = claims.sparkSession
    ensure_checkpoint_dir(spark)
    triangle = payment_triangle(claims, payments)
    cells = triangle.select("admit_month", "age", F.col("paid").cast("double").alias("paid")).toPandas() if triangle is not None else None
    schema = "admit_month date, reserve double, mean double, low double, high double"
    if cells is None or cells.empty:
        return spark.createDataFrame([], schema)
    table = cells.pivot(index="admit_month", columns="age", values="paid").sort_index()
    paid, months = table.fillna(0.0).to_numpy(), list(table.index)
    steps, size = _factors(paid[None])[0], len(paid)
    latest = np.array([paid[row, size - 1 - row] for row in range(size)])
    estimate = latest * np.array([np.prod(steps[size - 1 - row:-1]) for row in range(size)]) - latest

    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reserves = _redraw(paid, batch["id"].to_numpy(), seed)
            whole = np.hstack([reserves, reserves.sum(1, keepdims=True)])
            yield pd.DataFrame({"place": np.tile(np.arange(size + 1), len(batch)), "drawn": whole.ravel()})

    edge = (1 - share) / 2
    drawn = spark.range(draws).mapInPandas(redraw, "place int, drawn double").groupBy("place").agg(
        F.avg("drawn").alias("mean"), F.percentile("drawn", F.lit(edge)).alias("low"), F.percentile("drawn", F.lit(1 - edge)).alias("high"))
    known = spark.createDataFrame([(i, m, float(r)) for i, (m, r) in enumerate(zip([*months, None], [*estimate, estimate.sum()], strict=True))],
                                  "place int, admit_month date, reserve double")
    return known.join(drawn, "place").select("admit_month", "reserve", "mean", "low", "high")
