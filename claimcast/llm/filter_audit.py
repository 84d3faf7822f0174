"""How filters interact: what each one removes in every possible order.

Each document fails or passes five filters, so a part of the corpus is a table of
2 x 2 x 2 x 2 x 2 counts.  Every figure for every step of every order is a
contraction of that table: along each axis one takes the passing half, the failing
half or both.  Texts are read once, whatever the number of orders.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.tables import read_table, stored

FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"
# About a megabyte at a time, up to the end of a word.
_STRETCH = re.compile(rb"(?s).{1,1000000}[^\x20\x09-\x0D]*")


def text_failures(text: bytes) -> int:
    """Bits of the filters that a text fails: 1 short (under 200 words), 2 repetitive (under half of
    the words distinct), 4 over 3 % capitals, 8 holds one of ``SIGNS``."""
    words, distinct = 0, set()
    for stretch in _STRETCH.finditer(text):
        found = stretch[0].split()
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((words < 200) + 2 * (100 * len(distinct) < 50 * words) + 4 * (100 * capitals > 3 * len(text.decode()))
            + 8 * any(sign in text for sign in SIGNS))


def document_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """One row per document: id, part and failures (bits as in ``text_failures``, and 16 for a copy).

    A copy has the same text as a document with a smaller id.  Null ids are larger than all
    others; rows that share the smallest id are no copies of each other.  Null texts are
    empty, and a null part is the empty string.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int32()),
                 pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                names=["id", "part", "failures", "digest"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.col(text_column).cast("binary"))
    judged = stored(rows.mapInArrow(
        judge, f"id {rows.schema['id'].dataType.simpleString()}, part string, failures int, digest binary"), "filter-failures")
    firsts = judged.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "text_digest")
    # The id is part of the key, so copies of one text spread over all tasks.
    joined = judged.join(firsts, (F.col("digest") == F.col("text_digest")) & F.col("id").eqNullSafe(F.col("first")), "left")
    return joined.select("id", "part", (F.col("failures") + F.when(F.col("text_digest").isNull(), 16).otherwise(0)).alias("failures"))


def filter_orders(cells: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from counts per part and failures.

    ``cells`` has part, failures, n, good and toxic.  Counts within the part: kept after the
    step; removed by it; redundant, failing its filter but removed before; unique_fails,
    failing its filter alone; good_lost and toxic_lost among the removed; shapley, removed by
    its filter in all orders together.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, step) for order in orders for step in range(len(FILTERS))]

    def selection(kind: str) -> np.ndarray:
        def along(order: str, step: int, name: str) -> tuple[int, int]:
            place = order.index(name)
            if kind == "unique":
                return FAIL if place == step else PASS
            if place == step:
                return PASS if kind == "kept" else FAIL
            return PASS if place < step and kind != "failing" else ALL
        return np.array([[along(order, step, name) for order, step in steps] for name in FILTERS], np.int64)

    def contract(tables: np.ndarray, kind: str) -> np.ndarray:
        return np.einsum("pabcde,sa,sb,sc,sd,se->ps", tables, *selection(kind), optimize=True)

    own = np.array([FILTERS.index(order[step]) for order, step in steps])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100)
                tables = np.zeros((3, rows.num_rows, 2 ** len(FILTERS)), np.int64)
                for row, cells in enumerate(rows.column(1).to_pylist()):
                    for cell in cells:
                        tables[:, row, cell["failures"]] = cell["n"], cell["good"], cell["toxic"]
                # The first filter is the lowest bit, and so the last axis.
                count, good, toxic = tables.reshape(3, -1, *[2] * len(FILTERS)).transpose(0, 1, 6, 5, 4, 3, 2)
                removed = contract(count, "removed")
                shapley = np.stack([removed[:, own == i].sum(1) for i in range(len(FILTERS))], 1)[:, own]
                figures = (contract(count, "kept"), removed, contract(count, "failing") - removed, contract(count, "unique"),
                           contract(good, "removed"), contract(toxic, "removed"), shapley)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(np.repeat(np.arange(rows.num_rows), len(steps)))),
                     pa.array([order for order, _ in steps] * rows.num_rows), pa.array([step + 1 for _, step in steps] * rows.num_rows, pa.int32()),
                     *(pa.array(f.ravel()) for f in figures)],
                    names=["part", "filter_order", "step", *names])

    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    # At most 32 cells per part.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in names))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from all documents in each of their 120 orders, by language.

    A document with several label rows is good, or toxic, if any of them says so.
    """
    failures = document_failures(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    cells = failures.join(labels, "id", "left").groupBy("part", "failures").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("good", "toxic")))
    return filter_orders(cells)
