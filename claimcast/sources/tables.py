"""Readers for the policy file and the claim files.

Files are bound to a fixed schema **by column name**, never by position, so a
delivery with extra or reordered columns reads the same.  Parquet and headed
CSV files are both accepted; in CSV files, missing-value marks become null in
every column before the cells are cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcast.functions.columns import (
    null_tokens_to_null,
    parse_compact_date,
    parse_payment_ts,
)
from claimcast.session import path_exists

POLICY_RAW_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("birth_raw", T.StringType()),
    T.StructField("effective_raw", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("domicile", T.StringType()),
])

CLAIM_RAW_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("admit_ts", T.TimestampNTZType()),
    T.StructField("discharge_ts", T.TimestampNTZType()),
    T.StructField("paid_raw", T.StringType()),
    T.StructField("settlement", T.StringType()),
    T.StructField("care_type", T.StringType()),
    T.StructField("icd_code", T.StringType()),
    T.StructField("approved_amount", T.DecimalType(18, 2)),
    T.StructField("hospital_cost", T.DecimalType(18, 2)),
    T.StructField("submitted_ts", T.TimestampNTZType()),
])

POLICY_END_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("ended_raw", T.StringType()),
])

CLAIM_PAYMENT_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("payment_no", T.IntegerType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

# Columns that a file may lack; they are null then.
OPTIONAL_COLUMNS = ("submitted_ts",)

CLAIM_COLUMNS = [f.name for f in CLAIM_RAW_SCHEMA.fields]
POLICY_COLUMNS = [f.name for f in POLICY_RAW_SCHEMA.fields]

# Header names of the original spreadsheet exports, mapped to our column names.
POLICY_EXPORT_HEADERS = {
    "Nomor Polis": "policy_id",
    "Tanggal Lahir": "birth_raw",
    "Tanggal Efektif Polis": "effective_raw",
    "Gender": "gender",
    "Plan Code": "plan_code",
    "Domisili": "domicile",
}
CLAIM_EXPORT_HEADERS = {
    "Claim ID": "claim_id",
    "Nomor Polis": "policy_id",
    "Tanggal Pasien Masuk RS": "admit_ts",
    "Tanggal Pasien Keluar RS": "discharge_ts",
    "Tanggal Pembayaran Klaim": "paid_raw",
    "Reimburse/Cashless": "settlement",
    "Inpatient/Outpatient": "care_type",
    "ICD Diagnosis": "icd_code",
    "Nominal Klaim Yang Disetujui": "approved_amount",
    "Nominal Biaya RS Yang Terjadi": "hospital_cost",
}

TYPED_CLAIM_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("admit_ts", T.TimestampNTZType()),
    T.StructField("discharge_ts", T.TimestampNTZType()),
    T.StructField("paid_ts", T.TimestampNTZType()),
    T.StructField("settlement", T.StringType()),
    T.StructField("care_type", T.StringType()),
    T.StructField("icd_code", T.StringType()),
    T.StructField("approved_amount", T.DecimalType(18, 2)),
    T.StructField("hospital_cost", T.DecimalType(18, 2)),
    T.StructField("submitted_ts", T.TimestampNTZType()),
])


def bind_by_name(df: DataFrame, schema: T.StructType,
                 renames: dict[str, str] | None = None) -> DataFrame:
    """Select the schema's columns by name and cast each to its type.

    ``renames`` maps alternative header names onto schema names.  A column of
    the schema that the file lacks is an error, unless it is one of
    ``OPTIONAL_COLUMNS``; extra columns are dropped.
    """
    if renames:
        present = {c: renames[c] for c in df.columns if c in renames}
        if present:
            df = df.withColumnsRenamed(present)
    df = df.withColumns({c: F.lit(None) for c in OPTIONAL_COLUMNS if c in schema.names and c not in df.columns})
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read_any(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file, or a headed CSV file as text with its missing-value marks as nulls.

    Cells may hold line breaks, so Spark can't split a CSV file: large exports
    should come as several files in one folder.
    """
    if path.rstrip("/").endswith(".csv"):
        cells = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
        return cells.select(*[null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in cells.columns])
    return spark.read.parquet(path)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``name``.parquet of a data folder, or ``name``.csv if only that exists."""
    path, csv = table_path(base_dir, name), f"{base_dir.rstrip('/')}/{name}.csv"
    return _read_any(spark, csv if not path_exists(spark, path) and path_exists(spark, csv) else path)


def read_policies(spark: SparkSession, base_dir: str, name: str = "policies") -> DataFrame:
    """The policy file as raw text columns, bound by name."""
    return bind_by_name(_read_table(spark, base_dir, name), POLICY_RAW_SCHEMA,
                        POLICY_EXPORT_HEADERS)


def read_claims(spark: SparkSession, base_dir: str, name: str = "claims") -> DataFrame:
    """A claim delivery with its stored types, bound by name."""
    return bind_by_name(_read_table(spark, base_dir, name), CLAIM_RAW_SCHEMA,
                        CLAIM_EXPORT_HEADERS)


def read_policy_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """First days without cover, bound by name."""
    return bind_by_name(_read_table(spark, base_dir, "policy_ends"), POLICY_END_SCHEMA)


def read_claim_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment ledger, bound by name."""
    return bind_by_name(_read_table(spark, base_dir, "claim_payments"), CLAIM_PAYMENT_SCHEMA)


def read_policy_file(spark: SparkSession, path: str) -> DataFrame:
    """Any policy file (Parquet or headed CSV) bound by name to the raw schema."""
    return bind_by_name(_read_any(spark, path), POLICY_RAW_SCHEMA, POLICY_EXPORT_HEADERS)


def read_claim_file(spark: SparkSession, path: str) -> DataFrame:
    """Any claim file (Parquet or headed CSV) bound by name to the raw schema."""
    return bind_by_name(_read_any(spark, path), CLAIM_RAW_SCHEMA, CLAIM_EXPORT_HEADERS)


def typed_policies(raw: DataFrame) -> DataFrame:
    """Typed policy table: null tokens become null and the two dates are parsed
    strictly (a malformed non-null date fails the job).  Text is not trimmed."""
    text = {c: null_tokens_to_null(F.col(c).cast("string"))
            for c in ["policy_id", "birth_raw", "effective_raw", "gender", "plan_code", "domicile"]}
    return raw.select(
        text["policy_id"].alias("policy_id"),
        parse_compact_date(text["birth_raw"], "birth date").alias("birth_date"),
        parse_compact_date(text["effective_raw"], "policy start").alias("effective_date"),
        text["gender"].alias("gender"),
        text["plan_code"].alias("plan_code"),
        text["domicile"].alias("domicile"),
    )


def typed_claims(raw: DataFrame) -> DataFrame:
    """Typed claim table: null tokens become null in text columns and the
    payment date is parsed leniently (unparseable text becomes null)."""
    def text(c):
        return null_tokens_to_null(F.col(c).cast("string"))

    return raw.select(
        F.col("claim_id").cast("bigint").alias("claim_id"),
        text("policy_id").alias("policy_id"),
        F.col("admit_ts").cast("timestamp_ntz").alias("admit_ts"),
        F.col("discharge_ts").cast("timestamp_ntz").alias("discharge_ts"),
        parse_payment_ts(text("paid_raw")).alias("paid_ts"),
        text("settlement").alias("settlement"),
        text("care_type").alias("care_type"),
        text("icd_code").alias("icd_code"),
        F.col("approved_amount").cast("decimal(18,2)").alias("approved_amount"),
        F.col("hospital_cost").cast("decimal(18,2)").alias("hospital_cost"),
        F.col("submitted_ts").cast("timestamp_ntz").alias("submitted_ts"),
    )
