"""Writers for result tables and the forecast file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORECAST_FILE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back from it.

    Reading back cuts the lineage: later steps start from the written files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_forecast_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``id,value`` rows as CSV with a header to a new ``path``, in the frame's order.

    ``single_file`` gathers the (small) forecast into one file for hand-off;
    otherwise each partition writes its own part file.
    """
    out = df.select("id", "value")
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", True).csv(path)


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(FORECAST_FILE_SCHEMA).csv(path)
