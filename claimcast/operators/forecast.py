"""Recursive multi-month forecasting over many series at once.

The forecast state is one row per series holding, for each target, the tail
of its history that lags and windows reach (``h_<target>``) and the predictions made
so far (``p_<target>``).  Each step derives the step's feature row from those
arrays with built-in array functions, scores it with any
``DataFrame -> DataFrame`` scorer that adds ``pred_<target>`` columns, clamps
the predictions at 0 and appends them.  Parallelism comes from the series;
the steps are sequential, and the state is checkpointed after each one so the
plan stays small.

``compat=True`` reproduces the original single-series loop exactly, with its
quirks: at step 1 ``lag_2`` and at steps 1-2 ``lag_3`` are taken from the
history instead of the latest values, deviations are sample deviations at
step 0 and population deviations afterwards, short histories fall back to
other windows, and growth is 0.  ``compat=False`` applies the leak-free
feature definitions to history followed by predictions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.columns import clamp_non_negative, month_cos, month_sin
from claimcast.session import ensure_checkpoint_dir
from claimcast.operators.series import (
    GROWTH_PERIODS,
    GROWTH_TARGETS,
    LAGS,
    TARGETS,
    WINDOWS,
    WARM_UP,
    feature_columns,
)

DEFAULT_START = _dt.date(2025, 8, 1)
DEFAULT_HORIZON = 5

Scorer = Callable[[DataFrame], DataFrame]


# ---- array helpers (built-in higher-order functions, evaluated in the JVM) ----

def _tail(a: Column, n: int) -> Column:
    size = F.size(a)
    return F.slice(a, F.greatest(size - F.lit(n) + F.lit(1), F.lit(1)), F.least(size, F.lit(n)))


def _from_end(a: Column, k: int) -> Column:
    return F.try_element_at(a, F.lit(-k))


def _mean(a: Column) -> Column:
    return F.try_divide(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x), F.size(a).cast("double"))


def _sq_dev(a: Column) -> Column:
    m = _mean(a)
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))


def _std_sample(a: Column) -> Column:
    return F.when(F.size(a) >= 2, F.sqrt(_sq_dev(a) / (F.size(a) - 1).cast("double")))


def _std_pop(a: Column) -> Column:
    return F.when(F.size(a) >= 1, F.sqrt(_sq_dev(a) / F.size(a).cast("double")))


# ---- state ----

def history_state(monthly: DataFrame, keys: Sequence[str] = (), targets: Sequence[str] = TARGETS,
                  start: _dt.date | None = DEFAULT_START, lags: Sequence[int] = LAGS,
                  windows: Sequence[int] = WINDOWS) -> DataFrame:
    """One row per series: history length, last month, first forecast month
    and the latest values of each target in month order.

    Only as many months of a series are gathered as ``lags``, ``windows`` and
    yearly growth reach back, so the arrays are bounded whatever the history
    length.  Pass the lags and windows that the steps use.  ``start`` fixes the first
    forecast month for every series; ``None`` uses the month after each
    series' own last month.
    """
    keys = list(keys)
    tail = max(*lags, *windows, GROWTH_PERIODS) + 1
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("month"))
    ranked = monthly.select(*keys, "month", *[F.col(t).cast("double").alias(t) for t in targets],
                            F.row_number().over(latest_first).alias("_r"),
                            F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))
    grouped = (ranked.filter(F.col("_r") <= tail)
                     .groupBy(*keys)
                     .agg(F.max("_n").alias("n_hist"), F.max("month").alias("last_month"),
                          F.sort_array(F.collect_list(F.struct("month", *targets))).alias("_h")))
    first = (F.lit(start) if start is not None else F.add_months("last_month", 1))
    return grouped.select(
        *keys, F.col("n_hist").cast("int").alias("n_hist"), "last_month",
        first.cast("date").alias("start_month"),
        *[F.col("_h").getField(t).alias(f"h_{t}") for t in targets],
        *[F.array().cast("array<double>").alias(f"p_{t}") for t in targets])


def _compat_step(t: str, step: int, lags, windows) -> list[Column]:
    h, p = F.col(f"h_{t}"), F.col(f"p_{t}")
    n = F.col("n_hist")
    cols = []
    if step == 0:
        for k in lags:
            val = _from_end(h, k) if k <= 3 else F.when(n >= k, _from_end(h, k)).otherwise(_from_end(h, 1))
            cols.append(val.alias(f"{t}_lag_{k}"))
        previous = {windows[i]: windows[i - 1] for i in range(1, len(windows))}
        for w in windows:
            if w in previous:
                win_arr = F.when(n >= w, _tail(h, w)).otherwise(_tail(h, previous[w]))
            else:
                win_arr = _tail(h, w)
            cols += [_mean(win_arr).alias(f"{t}_mean_{w}"), _std_sample(win_arr).alias(f"{t}_std_{w}")]
        return cols
    a = F.concat(h, p)
    n_all = n + F.lit(step)
    for k in lags:
        if k <= 3:
            val = _from_end(p, k) if step >= k else _from_end(h, k)
        else:
            val = F.when(n_all >= k, _from_end(a, k)).otherwise(F.element_at(a, 1))
        cols.append(val.alias(f"{t}_lag_{k}"))
    for w in windows:
        arr = _tail(a, w)
        cols.append(_mean(arr).alias(f"{t}_mean_{w}"))
        std = _std_pop(arr)
        if w == min(windows):
            std = F.when(n_all >= w, std).otherwise(F.lit(0.0))
        cols.append(std.alias(f"{t}_std_{w}"))
    return cols


def _leak_free_step(t: str, lags, windows) -> list[Column]:
    a = F.concat(F.col(f"h_{t}"), F.col(f"p_{t}"))
    cols = [_from_end(a, k).alias(f"{t}_lag_{k}") for k in lags]
    for w in windows:
        arr = _tail(a, w)
        cols += [_mean(arr).alias(f"{t}_mean_{w}"), _std_sample(arr).alias(f"{t}_std_{w}")]
    return cols


def step_features(state: DataFrame, step: int, compat: bool = True,
                  targets: Sequence[str] = TARGETS, lags: Sequence[int] = LAGS,
                  windows: Sequence[int] = WINDOWS,
                  growth: Sequence[str] = GROWTH_TARGETS) -> DataFrame:
    """The state with the feature columns of forecast step ``step`` added."""
    month = F.add_months("start_month", step)
    num = F.month(month)
    extra = [F.lit(step).alias("step"), month.alias("month"),
             F.year(month).cast("double").alias("year"), num.cast("double").alias("month_num"),
             month_sin(num).alias("month_sin"), month_cos(num).alias("month_cos"),
             (F.col("n_hist") + F.lit(step)).cast("double").alias("trend")]
    for t in targets:
        extra += _compat_step(t, step, lags, windows) if compat else _leak_free_step(t, lags, windows)
    for g in growth:
        if compat:
            extra.append(F.lit(0.0).alias(f"yoy_{g}"))
        else:
            a = F.concat(F.col(f"h_{g}"), F.col(f"p_{g}"))
            base = _from_end(a, 13)
            extra.append(F.when(base == 0, F.lit(0.0))
                         .otherwise(_from_end(a, 1) / base - F.lit(1.0)).alias(f"yoy_{g}"))
    out = state.select("*", *extra)
    feats = feature_columns(targets, lags, windows, growth)
    return out.withColumns({c: F.col(c).cast("double") for c in feats})


def recursive_forecast(state: DataFrame, scorer: Scorer, keys: Sequence[str] = (),
                       horizon: int = DEFAULT_HORIZON, compat: bool = True,
                       targets: Sequence[str] = TARGETS, lags: Sequence[int] = LAGS,
                       windows: Sequence[int] = WINDOWS, growth: Sequence[str] = GROWTH_TARGETS,
                       keep_step_features: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Forecast ``horizon`` months for every series of ``state``.

    All targets are scored from the same feature row before any is fed back.
    Returns the long forecast ``(*keys, step, month, target, value)`` and,
    when asked, the feature rows of every step.
    """
    keys = list(keys)
    ensure_checkpoint_dir(state.sparkSession)
    state_cols = state.columns
    feats = feature_columns(targets, lags, windows, growth)
    step_rows = []
    for step in range(horizon):
        with_feats = step_features(state, step, compat, targets, lags, windows, growth)
        if keep_step_features:
            step_rows.append(with_feats.select(*keys, "step", "month", *feats))
        scored = scorer(with_feats)
        updates = {f"p_{t}": F.concat(F.col(f"p_{t}"),
                                      F.array(clamp_non_negative(F.col(f"pred_{t}"))))
                   for t in targets}
        state = scored.withColumns(updates).select(*state_cols)
        state = state.checkpoint(eager=True)
        if keep_step_features:
            step_rows[-1] = step_rows[-1].checkpoint(eager=True)
    long = state.select(*keys, "start_month", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"p_{t}").alias("values")) for t in targets]))
        .alias("_v"))
    long = long.select(*keys, "start_month", "_v.target", F.posexplode("_v.values").alias("step", "value"))
    long = long.select(*keys, F.col("step").cast("int").alias("step"),
                       F.add_months("start_month", F.col("step")).alias("month"), "target", "value")
    features = None
    if step_rows:
        features = step_rows[0]
        for extra in step_rows[1:]:
            features = features.unionByName(extra)
    return long, features


def forecast_wide(long: DataFrame, keys: Sequence[str] = (),
                  targets: Sequence[str] = TARGETS) -> DataFrame:
    """One row per series and month with one column per target."""
    keys = list(keys)
    return (long.groupBy(*keys, "step", "month")
                .agg(*[F.max(F.when(F.col("target") == t, F.col("value"))).alias(t) for t in targets]))


def minimum_history_filter(state: DataFrame, months: int) -> DataFrame:
    return state.filter(F.col("n_hist") >= months)


def leak_free_min_history() -> int:
    """Calendar months a series needs before its first training row exists."""
    return WARM_UP + 1
