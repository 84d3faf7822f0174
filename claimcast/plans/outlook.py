"""Jobs on how sure a forecast is: ranges from past errors, reserve ranges, and levels that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.operators import ranges
from claimcast.operators.experience import policy_month_totals
from claimcast.operators.policies import resolve_policy_attributes
from claimcast.operators.series import calendar_complete
from claimcast.plans.forecasting import HORIZON, portfolio_history
from claimcast.session import scratch_path
from claimcast.sources.tables import read_claim_payments, read_claims, read_policies


def forecast_intervals(spark: SparkSession, data_dir: str, errors_path: str | None = None) -> DataFrame:
    """Five-month forecast with an 80 % range from the model's own errors at every past month.

    The past forecasts stay as a table in ``errors_path``, or under the checkpoint folder.
    """
    path = errors_path or scratch_path(spark, "past-forecasts")
    ranges.past_forecasts(calendar_complete(portfolio_history(spark, data_dir)), horizon=HORIZON).write.parquet(path)
    return ranges.forecast_ranges(spark.read.parquet(path))


def reserve_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve per admission month and in all, with the range of redrawn payment triangles."""
    return ranges.reserve_ranges(read_claims(spark, data_dir), read_claim_payments(spark, data_dir))


def reconciled_forecasts(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of claims and amounts for the portfolio, its plans and their domiciles, which add up."""
    targets = ["frequency", "total_amount"]
    attributes = resolve_policy_attributes(read_policies(spark, data_dir).filter("policy_id IS NOT NULL"), ["plan_code", "domicile"])
    segments = (policy_month_totals(read_claims(spark, data_dir)).join(attributes, "policy_id", "left").groupBy("plan_code", "domicile", "month")
                .agg(*(F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in targets)).checkpoint())
    last = segments.agg(F.max("month")).first()[0]
    nothing = F.lit(None).cast("string")

    def level(name: str, plan, domicile):
        return F.struct(F.lit(name).alias("level"), plan.alias("plan_code"), domicile.alias("domicile"))

    levels = F.explode(F.array(level("total", nothing, nothing), level("plan", F.col("plan_code"), nothing),
                               level("segment", F.col("plan_code"), F.col("domicile"))))
    keys = ["level", "plan_code", "domicile"]
    monthly = segments.select("month", *targets, levels.alias("_l")).groupBy("_l.level", "_l.plan_code", "_l.domicile", "month").agg(
        *(F.sum(t).alias(t) for t in targets))
    bases = ranges.smoothed_levels(monthly, keys, targets).select(
        *keys, F.explode(F.array(*(F.struct(F.lit(t).alias("target"), F.col(t).alias("base")) for t in targets))).alias("_t")).select(*keys, "_t.*")
    # The smoothed level is the forecast of every coming month.
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return ranges.reconcile(bases.checkpoint()).withColumn("step", steps).select(
        *keys, "target", F.add_months(F.lit(last), F.col("step")).alias("month"), "base", "value")
