"""Monthly time-series features for the claim targets.

Every operator takes ``keys`` so one job handles many series (per plan, per
domicile, ...); ``keys=()`` is the single portfolio-wide series.  Windows are
partitioned by the keys and ordered by month.  The monthly tables hold one
row per series and month, so each window partition is bounded by the
calendar span, not by the claim volume.

Two feature definitions exist:

* ``series_features`` counts offsets in rows (months with claims), fills
  gaps backward, then forward, then with 0, and computes growth from the
  current month.  It reproduces the original monthly model table.
* ``leak_free_features`` works on a calendar-complete series, never fills
  from later rows, computes growth from earlier months only and drops the
  13 warm-up months, so a month's features depend only on its past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.columns import month_cos, month_sin
from claimcast.operators.experience import fill_calendar

TARGETS = ("frequency", "severity", "total_amount")
LAGS = (1, 2, 3, 6, 12)
WINDOWS = (3, 6, 12)
GROWTH_TARGETS = ("frequency", "severity")
GROWTH_PERIODS = 12
WARM_UP = 13


def feature_columns(targets: Sequence[str] = TARGETS, lags: Sequence[int] = LAGS,
                    windows: Sequence[int] = WINDOWS,
                    growth: Sequence[str] = GROWTH_TARGETS) -> list[str]:
    """The model features in training order (40 with the defaults)."""
    cols = ["year", "month_num"]
    for t in targets:
        cols += [f"{t}_lag_{k}" for k in lags]
        for n in windows:
            cols += [f"{t}_mean_{n}", f"{t}_std_{n}"]
    cols += ["month_sin", "month_cos", "trend"] + [f"yoy_{g}" for g in growth]
    return cols


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("month")


def _calendar_features(month: str | Column = "month") -> list[Column]:
    m = F.col(month) if isinstance(month, str) else month
    num = F.month(m)
    return [F.year(m).cast("double").alias("year"), num.cast("double").alias("month_num"),
            month_sin(num).alias("month_sin"), month_cos(num).alias("month_cos")]


def _raw_lag_window_features(keys, targets, lags, windows) -> list[Column]:
    w = _window(keys)
    cols = []
    for t in targets:
        x = F.col(t).cast("double")
        cols += [F.lag(x, k).over(w).alias(f"{t}_lag_{k}") for k in lags]
        for n in windows:
            frame = w.rowsBetween(-n, -1)
            cols += [F.avg(x).over(frame).alias(f"{t}_mean_{n}"),
                     F.stddev_samp(x).over(frame).alias(f"{t}_std_{n}")]
    return cols


def fill_backward_forward(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Each null cell takes the nearest later non-null value of its series,
    else the nearest earlier one, else 0.

    Both fills are running frames (``unboundedPreceding .. currentRow``), one
    over descending and one over ascending months, so each is a single pass.
    """
    later = Window.partitionBy(*keys).orderBy(F.desc("month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = _window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(later),
                            F.last(c, ignorenulls=True).over(earlier), F.lit(0.0))
              for c in columns}
    return df.withColumns(filled)


def series_features(monthly: DataFrame, keys: Sequence[str] = (), targets: Sequence[str] = TARGETS,
                    lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS,
                    growth: Sequence[str] = GROWTH_TARGETS) -> DataFrame:
    """The original monthly model table: one row per series month with claims.

    Offsets count rows; rolling means and sample deviations cover up to n
    previous rows; trend is the row position; growth is x / x 12 rows earlier
    - 1 (null on division by 0); then gaps are filled backward, forward, 0.
    """
    keys = list(keys)
    w = _window(keys)
    feats = feature_columns(targets, lags, windows, growth)
    cols = [*keys, "month", *[F.col(t).cast("double").alias(t) for t in targets],
            *_calendar_features(), *_raw_lag_window_features(keys, targets, lags, windows),
            (F.row_number().over(w) - 1).cast("double").alias("trend")]
    for g in growth:
        x = F.col(g).cast("double")
        cols.append((F.try_divide(x, F.lag(x, GROWTH_PERIODS).over(w)) - F.lit(1.0)).alias(f"yoy_{g}"))
    raw = monthly.select(*cols)
    filled = fill_backward_forward(raw, feats, keys)
    return filled.select(*keys, "month", *targets, *feats)


def calendar_complete(monthly: DataFrame, keys: Sequence[str] = (),
                      targets: Sequence[str] = TARGETS) -> DataFrame:
    """Targets as doubles with claim-free months inside each span set to 0."""
    base = monthly.select(*keys, "month", *[F.col(t).cast("double").alias(t) for t in targets])
    return fill_calendar(base, keys, {t: "double" for t in targets})


def leak_free_features(monthly: DataFrame, keys: Sequence[str] = (), targets: Sequence[str] = TARGETS,
                       lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS,
                       growth: Sequence[str] = GROWTH_TARGETS, drop_warm_up: bool = True,
                       complete: bool = True) -> DataFrame:
    """Features that use only earlier calendar months.

    Lags are in calendar months, windows cover the n previous months, trend
    counts months since the series' first, growth is x[t-1] / x[t-13] - 1 (0
    when the divisor is 0).  Months with fewer than 13 earlier months are
    dropped unless ``drop_warm_up`` is False.
    """
    keys = list(keys)
    series = calendar_complete(monthly, keys, targets) if complete else monthly
    w = _window(keys)
    feats = feature_columns(targets, lags, windows, growth)
    cols = [*keys, "month", *targets, *_calendar_features(),
            *_raw_lag_window_features(keys, targets, lags, windows),
            (F.row_number().over(w) - 1).cast("double").alias("trend")]
    for g in growth:
        prev = F.lag(g, 1).over(w)
        base = F.lag(g, GROWTH_PERIODS + 1).over(w)
        cols.append(F.when(base == 0, F.lit(0.0)).otherwise(prev / base - F.lit(1.0)).alias(f"yoy_{g}"))
    out = series.select(*cols)
    if drop_warm_up:
        out = out.filter(F.col("trend") >= WARM_UP)
    return out.select(*keys, "month", *targets, *feats)


def holdout_split(monthly: DataFrame, keys: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Mark each series' ``n`` latest months as holdout; position 1 is the latest."""
    w = Window.partitionBy(*keys).orderBy(F.desc("month"))
    pos = F.row_number().over(w)
    return monthly.withColumn("position", pos.cast("int")).withColumn("is_holdout", F.col("position") <= n)


def seasonal_profile(monthly: DataFrame, targets: Sequence[str] = TARGETS,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Month-of-year mean of each target over its overall mean (null if 0)."""
    keys = list(keys)
    long = monthly.select(*keys, F.month("month").alias("month_num"),
                          F.explode(F.array(*[F.struct(F.lit(t).alias("target"),
                                                       F.col(t).cast("double").alias("x"))
                                              for t in targets])).alias("v"))
    long = long.select(*keys, "month_num", "v.target", "v.x")
    per_month = long.groupBy(*keys, "target", "month_num").agg(
        F.sum("x").alias("_s"), F.count(F.lit(1)).alias("_n"))
    overall = Window.partitionBy(*keys, "target")
    mean_all = F.sum("_s").over(overall) / F.sum("_n").over(overall)
    return per_month.select(
        *keys, "target", F.col("month_num").cast("int").alias("month_num"),
        (F.col("_s") / F.col("_n")).alias("month_mean"),
        F.try_divide(F.col("_s") / F.col("_n"), mean_all).alias("index"),
        F.col("_n").cast("int").alias("n_years"))


def exp_smoothing_level(monthly: DataFrame, targets: Sequence[str] = TARGETS,
                        keys: Sequence[str] = (), alpha: float = 0.3) -> DataFrame:
    """Final level s[T-1] of simple exponential smoothing per series and target.

    s[0] = x[0] and s[t] = alpha*x[t] + (1-alpha)*s[t-1] unrolls to a weighted
    sum: weight (1-alpha)^(T-1) on x[0] and alpha*(1-alpha)^(T-1-t) on x[t]
    for t >= 1.  It is computed as one grouped sum, so no series is ever
    gathered into a single array.
    """
    keys = list(keys)
    w = _window(keys)
    pos = monthly.select(*keys, "month", *targets,
                         (F.row_number().over(w) - 1).alias("_pos"),
                         F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_len"))
    decay = F.lit(1.0 - alpha)
    age = (F.col("_len") - 1 - F.col("_pos")).cast("double")
    weight = F.when(F.col("_pos") == 0, F.pow(decay, age)).otherwise(F.lit(alpha) * F.pow(decay, age))
    sums = [F.sum(weight * F.col(t).cast("double")).alias(t) for t in targets]
    return pos.groupBy(*keys).agg(F.max("month").alias("fitted_last_month"), *sums)
