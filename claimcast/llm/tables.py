"""Intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder on any file system."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result has no lineage to recompute when an executor is lost, and Spark
    knows its size, so small tables are broadcast and large ones are not.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, ids: DataFrame, column: str, most_sent: int = 1_000_000) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids``, a table of that one bigint column.

    Up to ``most_sent`` distinct ids (about 30 MB in memory) are sent to every executor, so that
    the rows of ``df`` stay where they are.  More ids are joined as Spark plans it.
    """
    ids = stored(ids.distinct(), "wanted-ids")
    return df.join(F.broadcast(ids) if ids.count() <= most_sent else ids, column, "left_semi")
