"""Readers: headed CSV exports bind by header name to the same typed rows as Parquet."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from claimcast.sources.tables import (
    CLAIM_EXPORT_HEADERS,
    POLICY_EXPORT_HEADERS,
    read_claim_file,
    read_claims,
    read_policies,
    read_policy_file,
    typed_claims,
    typed_policies,
)
from tests.helpers import assert_same


# Spark's CSV writer trims cell text unless told not to; the exports keep it.
EXPORT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _as_export(df, headers: dict, extra: bool = True):
    """Rename columns back to the export headers, reverse their order and add
    a column the readers must ignore."""
    back = {ours: header for header, ours in headers.items()}
    out = df.select(*[F.col(c).alias(back.get(c, c)) for c in reversed(df.columns)])
    return out.withColumn("Keterangan", F.lit("unused")) if extra else out


def test_policy_csv_export_reads_like_parquet(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="claimcast-csv-") + "/policies.csv"
    _as_export(read_policies(spark, odd_dir), POLICY_EXPORT_HEADERS) \
        .write.options(**EXPORT_OPTIONS).csv(folder)
    from_csv = typed_policies(read_policy_file(spark, folder))
    from_parquet = typed_policies(read_policies(spark, odd_dir))
    assert from_csv.schema == from_parquet.schema
    assert_same(from_csv, from_parquet.toPandas(), list(from_parquet.columns))


def test_claim_csv_export_reads_like_parquet(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="claimcast-csv-") + "/claims.csv"
    _as_export(read_claims(spark, odd_dir), CLAIM_EXPORT_HEADERS) \
        .write.options(**EXPORT_OPTIONS).csv(folder)
    from_csv = typed_claims(read_claim_file(spark, folder))
    from_parquet = typed_claims(read_claims(spark, odd_dir))
    assert from_csv.schema == from_parquet.schema
    assert_same(from_csv, from_parquet.toPandas(), list(from_parquet.columns))
