"""Forecast evaluation: holdout errors per target (and per model)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_errors(df: DataFrame, by: Sequence[str], actual: str = "actual",
                    predicted: str = "predicted") -> DataFrame:
    """RMSE, MAE and MAPE per group.

    MAPE is the mean of |actual - predicted| / |actual| over rows with a
    non-zero actual, as a fraction; ``zero_actuals`` counts the rows it skips.
    """
    err = F.col(actual) - F.col(predicted)
    nonzero = F.col(actual) != 0
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(nonzero, F.abs(err) / F.abs(F.col(actual)))).alias("mape"),
        F.sum(F.when(nonzero, 0).otherwise(1)).cast("int").alias("zero_actuals"))
