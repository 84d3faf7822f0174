"""Forecasting jobs: monthly feature tables, models, recursive forecasts,
backtests and smoothing baselines.

Two model tables exist (see ``operators.series``): the original row-offset
table with backward/forward filling, used by the boosted portfolio forecast
that produces the submission file, and the leak-free calendar table, used by
ridge, random forest, the ensemble, backtests and the pooled segment models.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.functions.columns import month_cos, month_sin, period_id, round_half_even
from claimcast.operators import experience as exp
from claimcast.operators import forecast as fc
from claimcast.operators import models as ml
from claimcast.operators import series as ser
from claimcast.operators.evaluate import forecast_errors
from claimcast.session import ensure_checkpoint_dir, scratch_path
from claimcast.sources.sinks import read_forecast_csv, write_forecast_csv
from claimcast.sources.tables import read_claims, read_policies, typed_policies

TARGETS = list(ser.TARGETS)
FEATURES = ser.feature_columns()
FORECAST_START = fc.DEFAULT_START
FORECAST_END = _dt.date(2025, 12, 1)
HORIZON = fc.DEFAULT_HORIZON
HOLDOUT_MONTHS = 5
SMOOTHING_ALPHA = 0.3

# Output names of the three targets in the forecast file.
SUBMISSION_METRICS = {"frequency": "Claim_Frequency", "severity": "Claim_Severity",
                      "total_amount": "Total_Claim"}

_SEED_COLUMNS = ["trend", "lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "mean_3", "std_3",
                 "mean_6", "std_6", "mean_12", "std_12"]


# ---- inputs ----

def portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.monthly_targets(read_claims(spark, data_dir))


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table, computed once: a few rows from which a forecast job derives all else."""
    ensure_checkpoint_dir(spark)
    return portfolio_monthly(spark, data_dir).checkpoint()


def plan_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.monthly_targets_by_attribute(read_claims(spark, data_dir),
                                            read_policies(spark, data_dir), "plan_code")


def _months_between(a: _dt.date, b: _dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def _add_months(d: _dt.date, n: int) -> _dt.date:
    m = d.month - 1 + n
    return _dt.date(d.year + m // 12, m % 12 + 1, 1)


# ---- SQL references for the feature tables ----

def _targets_sql(keys: list[str]) -> str:
    if not keys:
        return """SELECT CAST(date_trunc('month', admit_ts) AS DATE) AS month,
       CAST(COUNT(*) AS DOUBLE) AS frequency,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) AS total_amount
FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1"""
    k = keys[0]
    return f"""SELECT pa.{k}, CAST(date_trunc('month', admit_ts) AS DATE) AS month,
       CAST(COUNT(*) AS DOUBLE) AS frequency,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity,
       CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) AS total_amount
FROM claims c LEFT JOIN (
  SELECT policy_id, CASE WHEN COUNT({k}) = COUNT(*) AND MIN({k}) = MAX({k}) THEN MIN({k}) END AS {k}
  FROM policies GROUP BY policy_id) pa ON c.policy_id = pa.policy_id
WHERE admit_ts IS NOT NULL GROUP BY 1, 2"""


def _calendar_cte(keys: list[str]) -> str:
    """CTEs ending in ``s``: calendar-complete targets per series."""
    key_sel = "".join(f"{k}, " for k in keys)
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    on = "".join(f"cal.{k} IS NOT DISTINCT FROM m.{k} AND " for k in keys)
    return f"""m AS ({_targets_sql(keys)}),
b AS (SELECT {key_sel}MIN(month) AS lo, MAX(month) AS hi FROM m{group}),
cal AS (SELECT {key_sel}CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
s AS (SELECT {''.join(f'cal.{k}, ' for k in keys)}cal.month, COALESCE(m.frequency, 0.0) AS frequency,
             COALESCE(m.severity, 0.0) AS severity, COALESCE(m.total_amount, 0.0) AS total_amount
      FROM cal LEFT JOIN m ON {on}cal.month = m.month)"""


def _features_sql(keys: list[str], leak_free: bool) -> str:
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    w = f"{part}ORDER BY month"
    key_sel = "".join(f"{k}, " for k in keys)
    raw = [f"CAST(year(month) AS DOUBLE) AS year", "CAST(month(month) AS DOUBLE) AS month_num"]
    for t in TARGETS:
        raw += [f"lag({t}, {k}) OVER ({w}) AS {t}_lag_{k}" for k in ser.LAGS]
        for n in ser.WINDOWS:
            frame = f"({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
            raw += [f"avg({t}) OVER {frame} AS {t}_mean_{n}",
                    f"stddev_samp({t}) OVER {frame} AS {t}_std_{n}"]
    raw += ["sin(2 * pi() * month(month) / 12) AS month_sin",
            "cos(2 * pi() * month(month) / 12) AS month_cos",
            f"CAST(row_number() OVER ({w}) - 1 AS DOUBLE) AS trend"]
    for g in ser.GROWTH_TARGETS:
        if leak_free:
            raw.append(f"CASE WHEN lag({g}, 13) OVER ({w}) = 0 THEN 0.0 "
                       f"ELSE lag({g}, 1) OVER ({w}) / lag({g}, 13) OVER ({w}) - 1 END AS yoy_{g}")
        else:
            raw.append(f"CASE WHEN lag({g}, 12) OVER ({w}) = 0 THEN NULL "
                       f"ELSE {g} / lag({g}, 12) OVER ({w}) - 1 END AS yoy_{g}")
    if leak_free:
        source = _calendar_cte(keys)
    else:
        source = f"s AS ({_targets_sql(keys)})"
    sql = f"WITH {source},\nf AS (SELECT {key_sel}month, frequency, severity, total_amount,\n  " + \
          ",\n  ".join(raw) + "\nFROM s)\n"
    if leak_free:
        return sql + f"SELECT {key_sel}month, frequency, severity, total_amount, " + \
            ", ".join(FEATURES) + " FROM f WHERE trend >= 13"
    fills = []
    for c in FEATURES:
        later = f"first_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        earlier = f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        fills.append(f"COALESCE({c}, {later}, {earlier}, 0.0) AS {c}")
    return sql + f"SELECT {key_sel}month, frequency, severity, total_amount,\n  " + ",\n  ".join(fills) + "\nFROM f"


# ---- feature tables ----

MONTHLY_FEATURE_MATRIX_SQL = _features_sql([], leak_free=False)
SERIES_FEATURES_BY_PLAN_SQL = _features_sql(["plan_code"], leak_free=False)
SERIES_FEATURES_GAPFREE_SQL = _features_sql([], leak_free=True)


def monthly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio's monthly training table: three targets and 40 features."""
    return ser.series_features(portfolio_monthly(spark, data_dir))


def series_features_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 monthly features computed per plan series in one job."""
    return ser.series_features(plan_monthly(spark, data_dir), ["plan_code"])


def series_features_gapfree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free features on the calendar-complete portfolio series."""
    return ser.leak_free_features(portfolio_monthly(spark, data_dir))


# ---- calendar, seeds, holdout, seasonality, smoothing ----

FORECAST_CALENDAR_SQL = """
WITH h AS (SELECT COUNT(DISTINCT date_trunc('month', admit_ts)) AS n FROM claims WHERE admit_ts IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, CAST(month(month) - 8 AS INTEGER) AS step, CAST(year(month) AS INTEGER) AS year,
       CAST(month(month) AS INTEGER) AS month_num,
       sin(2 * pi() * month(month) / 12) AS month_sin, cos(2 * pi() * month(month) / 12) AS month_cos,
       CAST(h.n + month(month) - 8 AS INTEGER) AS trend
FROM m, h
"""


def forecast_calendar(spark: SparkSession, data_dir: str, start: _dt.date = FORECAST_START,
                      horizon: int = HORIZON) -> DataFrame:
    """Calendar, cyclical and trend features of the forecast months."""
    state = fc.history_state(portfolio_monthly(spark, data_dir), [], TARGETS, start=start)
    steps = state.select("n_hist", "start_month", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
                         .alias("step"))
    month = F.add_months("start_month", F.col("step"))
    return steps.select(month.alias("month"), F.col("step").cast("int").alias("step"),
                        F.year(month).alias("year"), F.month(month).alias("month_num"),
                        month_sin(F.month(month)).alias("month_sin"),
                        month_cos(F.month(month)).alias("month_cos"),
                        (F.col("n_hist") + F.col("step")).cast("int").alias("trend"))


def _seed_rows(state: DataFrame, keys: list[str]) -> DataFrame:
    feats = fc.step_features(state, 0, compat=True)
    per_target = [F.struct(F.lit(t).alias("target"),
                           *[F.col(f"{t}_{c}").alias(c) for c in _SEED_COLUMNS if c != "trend"])
                  for t in TARGETS]
    rows = feats.select(*keys, "month", F.col("trend").cast("int").alias("trend"),
                        F.explode(F.array(*per_target)).alias("_t"))
    return rows.select(*keys, "_t.target", "month", "trend",
                       *[F.col(f"_t.{c}").alias(c) for c in _SEED_COLUMNS if c != "trend"])


def forecast_seed_features(spark: SparkSession, data_dir: str,
                           start: _dt.date = FORECAST_START) -> DataFrame:
    """First-forecast-month lag and window features per target, from the
    tail of the monthly history (series with under 3 months give no rows)."""
    state = fc.history_state(portfolio_monthly(spark, data_dir), [], TARGETS, start=start)
    return _seed_rows(fc.minimum_history_filter(state, 3), [])


def forecast_seed_features_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-forecast-month features per plan series and target; the month is
    the one after each plan's last claim month."""
    state = fc.history_state(plan_monthly(spark, data_dir), ["plan_code"], TARGETS, start=None)
    return _seed_rows(fc.minimum_history_filter(state, 3), ["plan_code"])


HOLDOUT_SPLIT_SQL = """
WITH pa AS (SELECT policy_id, CASE WHEN COUNT(plan_code) = COUNT(*) AND MIN(plan_code) = MAX(plan_code)
                                   THEN MIN(plan_code) END AS plan_code FROM policies GROUP BY policy_id),
m AS (SELECT pa.plan_code, CAST(date_trunc('month', admit_ts) AS DATE) AS month, COUNT(*) AS frequency,
             CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity,
             CAST(COALESCE(SUM(approved_amount), 0) AS DECIMAL(28,2)) AS total_amount
      FROM claims c LEFT JOIN pa ON c.policy_id = pa.policy_id
      WHERE admit_ts IS NOT NULL GROUP BY 1, 2)
SELECT plan_code, month, frequency, severity, total_amount,
       CAST(row_number() OVER (PARTITION BY plan_code ORDER BY month DESC) AS INTEGER) AS position,
       row_number() OVER (PARTITION BY plan_code ORDER BY month DESC) <= 5 AS is_holdout
FROM m
"""


def holdout_split(spark: SparkSession, data_dir: str, n: int = HOLDOUT_MONTHS) -> DataFrame:
    """Marks each plan series' n latest claim months as holdout."""
    m = exp.monthly_experience_by_policy_attribute(read_claims(spark, data_dir),
                                                   read_policies(spark, data_dir), "plan_code")
    m = m.select("plan_code", "month", "frequency", "severity", "total_amount")
    return ser.holdout_split(m, ["plan_code"], n)


SEASONAL_PROFILE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', admit_ts) AS DATE) AS month, CAST(COUNT(*) AS DOUBLE) AS frequency,
                  CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity,
                  CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) AS total_amount
           FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1),
l AS (SELECT month, 'frequency' AS target, frequency AS x FROM m
      UNION ALL SELECT month, 'severity', severity FROM m
      UNION ALL SELECT month, 'total_amount', total_amount FROM m),
g AS (SELECT target, CAST(month(month) AS INTEGER) AS month_num, AVG(x) AS month_mean, CAST(COUNT(*) AS INTEGER) AS n_years
      FROM l GROUP BY 1, 2),
o AS (SELECT target, AVG(x) AS mu FROM l GROUP BY 1)
SELECT g.target, month_num, month_mean, CASE WHEN mu = 0 THEN NULL ELSE month_mean / mu END AS index, n_years
FROM g JOIN o ON g.target = o.target
"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index per calendar month for frequency, severity and total."""
    return ser.seasonal_profile(portfolio_monthly(spark, data_dir))


EXP_SMOOTHING_FORECAST_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', admit_ts) AS DATE) AS month, CAST(COUNT(*) AS DOUBLE) AS frequency,
                  CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) / COUNT(*) AS severity,
                  CAST(COALESCE(SUM(approved_amount), 0) AS DOUBLE) AS total_amount
           FROM claims WHERE admit_ts IS NOT NULL GROUP BY 1),
s AS (SELECT 'frequency' AS target, list_reduce(list(frequency ORDER BY month), lambda a, x: 0.3 * x + 0.7 * a) AS value, MAX(month) AS last FROM m
      UNION ALL SELECT 'severity', list_reduce(list(severity ORDER BY month), lambda a, x: 0.3 * x + 0.7 * a), MAX(month) FROM m
      UNION ALL SELECT 'total_amount', list_reduce(list(total_amount ORDER BY month), lambda a, x: 0.3 * x + 0.7 * a), MAX(month) FROM m),
f AS (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT target, f.month, value, last AS fitted_last_month FROM s, f
"""


def _flat_forecast(levels: DataFrame, keys: list[str], first_month, horizon: int) -> DataFrame:
    per_target = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value"))
                                     for t in TARGETS]))
    rows = levels.select(*keys, "fitted_last_month", per_target.alias("_tv"))
    rows = rows.select(*keys, "fitted_last_month", "_tv.target", "_tv.value",
                       F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_step"))
    start = F.lit(first_month) if first_month is not None else F.add_months("fitted_last_month", 1)
    return rows.select(*keys, "target", F.add_months(start, F.col("_step")).alias("month"),
                       "value", "fitted_last_month")


def exp_smoothing_forecast(spark: SparkSession, data_dir: str, alpha: float = SMOOTHING_ALPHA,
                           start: _dt.date = FORECAST_START, horizon: int = HORIZON) -> DataFrame:
    """Simple exponential smoothing of each target with a flat forecast."""
    levels = ser.exp_smoothing_level(portfolio_monthly(spark, data_dir), TARGETS, [], alpha)
    return _flat_forecast(levels, [], start, horizon)


SEGMENT_EXP_SMOOTHING_FORECAST_SQL = "WITH " + _calendar_cte(["domicile"]) + """,
l AS (SELECT domicile, 'frequency' AS target, month, frequency AS x FROM s
        UNION ALL SELECT domicile, 'severity', month, severity FROM s
        UNION ALL SELECT domicile, 'total_amount', month, total_amount FROM s),
r AS (SELECT domicile, target, list_reduce(list(x ORDER BY month), lambda a, x: 0.3 * x + 0.7 * a) AS value,
             MAX(month) AS last FROM l GROUP BY 1, 2)
SELECT domicile, target, CAST(last + to_months(CAST(k AS INTEGER)) AS DATE) AS month, value
FROM r, (SELECT unnest(range(1, 6)) AS k)
"""


def segment_exp_smoothing_forecast(spark: SparkSession, data_dir: str, alpha: float = SMOOTHING_ALPHA,
                                   horizon: int = HORIZON) -> DataFrame:
    """Exponential smoothing forecasts for every domicile series at once, on
    calendar-complete series, for the months after each series' last month."""
    monthly = exp.monthly_targets_by_attribute(read_claims(spark, data_dir),
                                               read_policies(spark, data_dir), "domicile")
    series = ser.calendar_complete(monthly, ["domicile"])
    levels = ser.exp_smoothing_level(series, TARGETS, ["domicile"], alpha)
    return _flat_forecast(levels, ["domicile"], None, horizon).drop("fitted_last_month")


# ---- boosted models on the original monthly table ----

def boosted_models(monthly: DataFrame, params: ml.BoostingParams = ml.BoostingParams()) -> dict:
    """The three boosted models fitted on the features of a monthly table."""
    return ml.fit_boosted(ser.series_features(monthly), FEATURES, TARGETS, params)


def claim_model_training(spark: SparkSession, data_dir: str,
                         params: ml.BoostingParams = ml.BoostingParams(),
                         model_path: str | None = None) -> DataFrame:
    """Train the three boosted models, save them for scoring, and report
    each feature's impurity importance and rank per target.

    ``model_path`` must not exist yet; ``boosted_claim_scoring`` loads from it.
    """
    models = boosted_models(portfolio_history(spark, data_dir), params)
    ml.save_models(models, model_path or scratch_path(spark, "boosted-models"))
    imp = ml.feature_importance(models, FEATURES)
    return imp.select("target", "feature", "importance", "rank")


def top_features(spark: SparkSession, data_dir: str, k: int = 5,
                 params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """The k most important features of each target's boosted model."""
    imp = ml.feature_importance(boosted_models(portfolio_history(spark, data_dir), params), FEATURES)
    return imp.filter(F.col("rank") <= k).select("target", "rank", "feature", "importance")


def boosted_claim_scoring(spark: SparkSession, data_dir: str, params: ml.BoostingParams = ml.BoostingParams(),
                          model_path: str | None = None) -> DataFrame:
    """Score the monthly feature rows with the three boosted models, clamped at 0.

    Models saved under ``model_path`` are loaded; without it, they are trained first.
    """
    monthly = portfolio_history(spark, data_dir)
    models = ml.load_boosted(model_path, TARGETS) if model_path else boosted_models(monthly, params)
    scored = ml.model_scorer(models, FEATURES, clamp=True)(ser.series_features(monthly))
    return scored.select("month", *TARGETS, *[f"pred_{t}" for t in TARGETS])


def score_with_saved_models(features: DataFrame, model_path: str) -> DataFrame:
    """Actual value, prediction and relative error of saved models per month and target."""
    scored = ml.model_scorer(ml.load_boosted(model_path, TARGETS), FEATURES, clamp=True)(features)
    rows = scored.select("month", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"), F.col(f"pred_{t}").alias("predicted"))
        for t in TARGETS])).alias("_t")).select("month", "_t.*")
    return rows.withColumn("error", F.try_divide(F.abs(F.col("actual") - F.col("predicted")), "actual"))


def saved_model_monitoring(spark: SparkSession, data_dir: str, cutoff: _dt.date = _dt.date(2025, 1, 1),
                           params: ml.BoostingParams = ml.BoostingParams(), model_path: str | None = None) -> DataFrame:
    """Errors on the months from ``cutoff`` on of models fitted on earlier months and saved.

    Each month is predicted from the months before it alone; growing errors tell that
    retraining is due.  ``model_path`` must not exist yet.
    """
    features = ser.leak_free_features(portfolio_history(spark, data_dir))
    path = model_path or scratch_path(spark, "monitored-models")
    ml.save_models(ml.fit_boosted(features.filter(F.col("month") < F.lit(cutoff)), FEATURES, TARGETS, params), path)
    return score_with_saved_models(features.filter(F.col("month") >= F.lit(cutoff)), path)


def boosted_forecast(monthly: DataFrame, params: ml.BoostingParams = ml.BoostingParams(),
                     start: _dt.date = FORECAST_START, horizon: int = HORIZON,
                     keep_step_features: bool = False):
    """The original recursive forecast: compat step features, boosted models."""
    models = boosted_models(monthly, params)
    state = fc.minimum_history_filter(fc.history_state(monthly, [], TARGETS, start=start), 3)
    return fc.recursive_forecast(state, ml.model_scorer(models, FEATURES), [], horizon, compat=True,
                                 keep_step_features=keep_step_features)


def forecast_step_features(spark: SparkSession, data_dir: str,
                           params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """The exact feature rows of each recursive step, one row per step and target."""
    _, feats = boosted_forecast(portfolio_history(spark, data_dir), params, keep_step_features=True)
    per_target = [F.struct(F.lit(t).alias("target"),
                           *[F.col(f"{t}_{c}").alias(c) for c in _SEED_COLUMNS if c != "trend"])
                  for t in TARGETS]
    rows = feats.select("step", "month", F.col("trend").cast("int").alias("trend"),
                        "yoy_frequency", "yoy_severity", F.explode(F.array(*per_target)).alias("_t"))
    return rows.select(F.col("step").cast("int").alias("step"), "month", "_t.target", "trend",
                       *[F.col(f"_t.{c}").alias(c) for c in _SEED_COLUMNS if c != "trend"],
                       "yoy_frequency", "yoy_severity")


def submission_rows(long: DataFrame) -> DataFrame:
    """``id, value`` rows of the forecast file, ordered by month then target."""
    rows = None
    for rank, (t, metric) in enumerate(SUBMISSION_METRICS.items()):
        part = (long.filter(F.col("target") == t)
                    .select(period_id("month", metric).alias("id"),
                            round_half_even("value", 2).alias("value"), "month",
                            F.lit(rank).alias("_o")))
        rows = part if rows is None else rows.unionByName(part)
    return rows.orderBy("month", "_o").select("id", "value")


def claim_forecast_submission(spark: SparkSession, data_dir: str, out_path: str | None = None,
                              params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """The whole forecast job: both files in, a 15-row ``id,value`` CSV out
    (five months of frequency, severity and total), returned as read back."""
    # The policy file is read and validated (dates parse strictly) as part of
    # the job; its rows do not enter the forecast.
    # Counting the dates themselves keeps Spark from leaving out their parsing.
    typed_policies(read_policies(spark, data_dir)).agg(F.count("birth_date"), F.count("effective_date")).collect()
    long, _ = boosted_forecast(portfolio_history(spark, data_dir), params)
    path = out_path or scratch_path(spark, "forecast-csv")
    write_forecast_csv(submission_rows(long), path, single_file=True)
    return read_forecast_csv(spark, path)


def claim_forecast_report(spark: SparkSession, data_dir: str, n_actual: int = 6,
                          params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """The forecast months beside the last six actual months."""
    monthly = portfolio_history(spark, data_dir)
    actual = ser.holdout_split(monthly, [], n_actual).filter("is_holdout").select(
        "month", *TARGETS, F.lit(False).alias("is_forecast"))
    long, _ = boosted_forecast(monthly, params)
    wide = fc.forecast_wide(long).select("month", *TARGETS, F.lit(True).alias("is_forecast"))
    return actual.unionByName(wide)


def coherent_total_forecast(spark: SparkSession, data_dir: str,
                            params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Total claims forecast as predicted frequency times predicted severity."""
    long, _ = boosted_forecast(portfolio_history(spark, data_dir), params)
    wide = fc.forecast_wide(long)
    return wide.select("month", "frequency", "severity",
                       (F.col("frequency") * F.col("severity")).alias("total"))


# ---- leak-free models ----

def leak_free_forecast(monthly: DataFrame, keys: list[str], fit, horizon: int | None = None,
                       end: _dt.date | None = FORECAST_END, train_until: _dt.date | None = None):
    """Recursive leak-free forecast of every series in ``monthly``.

    Series are made calendar-complete; models are fitted (pooled over all
    series) on the months with 13 earlier months, before ``train_until``
    when given.  Each series is forecast from the month after its own last
    training month, for ``horizon`` months or until ``end``.
    """
    series = ser.calendar_complete(monthly, keys)
    if train_until is not None:
        series = series.filter(F.col("month") < F.lit(train_until))
    train = ser.leak_free_features(series, keys, complete=False)
    models = fit(train, FEATURES, TARGETS)
    state = fc.history_state(series, keys, TARGETS, start=None)
    state = fc.minimum_history_filter(state, fc.leak_free_min_history())
    if horizon is None:
        last = state.agg(F.max("last_month")).first()[0]
        horizon = max(1, _months_between(last, end)) if last is not None else HORIZON
    long, _ = fc.recursive_forecast(state, ml.model_scorer(models, FEATURES), keys, horizon,
                                    compat=False)
    return long


def _window_rows(long: DataFrame, start: _dt.date = FORECAST_START,
                 end: _dt.date = FORECAST_END) -> DataFrame:
    return (long.filter((F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end)))
                .select("month", "target", "value"))


def ridge_claim_forecast(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Recursive ridge forecast of the three targets on leak-free features."""
    def fit(train, feats, targets):
        return ml.fit_ridge(train, feats, targets, ml.RidgeParams(alpha))
    return _window_rows(leak_free_forecast(portfolio_history(spark, data_dir), [], fit))


def random_forest_claim_forecast(spark: SparkSession, data_dir: str,
                                 params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """Recursive random-forest forecast of the three targets."""
    def fit(train, feats, targets):
        return ml.fit_forest(train, feats, targets, params)
    return _window_rows(leak_free_forecast(portfolio_history(spark, data_dir), [], fit))


def _boosted_fit(params: ml.BoostingParams):
    def fit(train, feats, targets):
        return ml.fit_boosted(train, feats, targets, params)
    return fit


def ensemble_claim_forecast(spark: SparkSession, data_dir: str, w_boosted: float = 0.5,
                            w_forest: float = 0.5,
                            boosting: ml.BoostingParams = ml.BoostingParams(),
                            forest: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """Weighted blend of the boosted and random-forest forecasts, with both members."""
    if abs(w_boosted + w_forest - 1.0) > 1e-12:
        raise ValueError("ensemble weights must sum to 1")
    monthly = portfolio_history(spark, data_dir)
    b = _window_rows(leak_free_forecast(monthly, [], _boosted_fit(boosting))).withColumnRenamed("value", "boosted")
    f = _window_rows(leak_free_forecast(monthly, [], lambda tr, fe, ta: ml.fit_forest(tr, fe, ta, forest)))
    f = f.withColumnRenamed("value", "forest")
    both = b.join(f, ["month", "target"])
    value = F.lit(w_boosted) * F.col("boosted") + F.lit(w_forest) * F.col("forest")
    return both.select("month", "target", value.alias("value"), "boosted", "forest")


def segment_claim_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                           params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Pooled boosted models over every plan series; each series forecast for
    the five months after its own last month."""
    ensure_checkpoint_dir(spark)
    long = leak_free_forecast(plan_monthly(spark, data_dir).checkpoint(), ["plan_code"], _boosted_fit(params),
                              horizon=horizon)
    return long.select("plan_code", "month", "target", "value")


# ---- backtests ----

def _holdout_start(series: DataFrame, n: int) -> _dt.date:
    last = series.agg(F.max("month")).first()[0]
    return _add_months(last, -(n - 1))


def _actuals(series: DataFrame, start: _dt.date) -> DataFrame:
    per_target = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"))
                                     for t in TARGETS]))
    rows = series.filter(F.col("month") >= F.lit(start)).select("month", per_target.alias("_t"))
    return rows.select("month", "_t.target", "_t.actual")


def _backtest(spark: SparkSession, data_dir: str, n: int, models: dict) -> DataFrame:
    monthly = portfolio_history(spark, data_dir)
    series = ser.calendar_complete(monthly)
    start = _holdout_start(series, n)
    actual = _actuals(series, start)
    preds = []
    for name, fit in models.items():
        if name == "exp_smoothing":
            history = series.filter(F.col("month") < F.lit(start))
            levels = ser.exp_smoothing_level(history, TARGETS, [], SMOOTHING_ALPHA)
            long = _flat_forecast(levels, [], None, n).select("month", "target", "value")
        else:
            long = leak_free_forecast(monthly, [], fit, horizon=n, train_until=start)
            long = long.select("month", "target", "value")
        preds.append(long.withColumn("model", F.lit(name)))
    all_preds = preds[0]
    for p in preds[1:]:
        all_preds = all_preds.unionByName(p)
    joined = actual.join(all_preds, ["month", "target"])
    return joined.select("model", "target", "actual", F.col("value").alias("predicted"))


def forecast_backtest_errors(spark: SparkSession, data_dir: str, n: int = HOLDOUT_MONTHS,
                             params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Boosted forecast of the last five months from earlier months only:
    RMSE, MAE and MAPE per target."""
    pairs = _backtest(spark, data_dir, n, {"boosted": _boosted_fit(params)})
    return forecast_errors(pairs, ["target"]).select("target", "n", "rmse", "mae", "mape", "zero_actuals")


def model_comparison_backtest(spark: SparkSession, data_dir: str, n: int = HOLDOUT_MONTHS,
                              params: ml.BoostingParams = ml.BoostingParams(),
                              alpha: float = 1.0) -> DataFrame:
    """Boosting, ridge and exponential smoothing on one holdout, per target."""
    models = {"boosted": _boosted_fit(params),
              "ridge": lambda tr, fe, ta: ml.fit_ridge(tr, fe, ta, ml.RidgeParams(alpha)),
              "exp_smoothing": None}
    pairs = _backtest(spark, data_dir, n, models)
    return forecast_errors(pairs, ["model", "target"]).select(
        "model", "target", "rmse", "mae", "mape", "zero_actuals")
