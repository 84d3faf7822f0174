"""Clean a document table for training and encode it.

Each stage takes what the one before kept.  Documents that fail the quality rules
go; one document of each near-duplicate group stays; documents that contain
benchmark items go; live secrets are replaced by their kind; the rest is encoded.
Rows are told apart by a key of their own, since document ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.contamination import contained_items
from claimcast.llm.credentials import redact
from claimcast.llm.near_duplicates import near_duplicate_groups
from claimcast.llm.piece_codec import encode_texts, read_piece_model
from claimcast.llm.quality import quality_verdicts
from claimcast.llm.tables import read_table, stored


KEY = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key per row; written, so that each later read sees the same keys."""
    return docs if KEY in docs.columns else stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed-documents")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    docs = keyed(docs)
    return docs.join(quality_verdicts(docs, KEY).filter("kept").select(KEY), KEY, "left_semi").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    docs = keyed(docs)
    groups = near_duplicate_groups(docs, id_column=KEY).select(KEY, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    firsts = docs.select(KEY, "doc_id").join(groups, KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(firsts.select(f"first.{KEY}"), KEY, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table.

    Items of one or two words prove nothing, since any text may hold them.
    """
    docs = keyed(docs)
    leaks = contained_items(docs, read_table(spark, sf_dir, "benchmark"), id_column=KEY).filter("n_words > 2").select(KEY).distinct()
    return docs.join(leaks, KEY, "left_anti").select(*docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live secrets replaced in their texts."""
    return redact(keyed(docs), KEY)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_texts(docs, read_piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", replace_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
