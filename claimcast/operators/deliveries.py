"""Claim deliveries: latest versions, upserts and change audits.

A claim delivery may repeat a claim id (resubmissions and corrections).  The
current version of a claim is the largest row of its claim id, an aggregation with
map-side combine, so a claim id repeated many times never gathers its rows
in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.sources.tables import CLAIM_COLUMNS

COMPARED_COLUMNS = [c for c in CLAIM_COLUMNS if c not in ("claim_id", "submitted_ts")]


def _latest_by(df: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per claim id, the row with the largest ``order`` columns; the remaining columns
    break ties (nulls lowest), so the choice is deterministic on reruns.

    The largest struct of all columns is that row, so each column is shuffled once.
    """
    rest = [c for c in columns if c != "claim_id" and c not in order]
    picked = df.groupBy("claim_id").agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*["claim_id" if c == "claim_id" else F.col(f"_row.{c}").alias(c) for c in columns])


def latest_per_claim(claims: DataFrame) -> DataFrame:
    """One row per claim id: the row with the latest ``submitted_ts``."""
    return _latest_by(claims, ["submitted_ts"], claims.columns)


def merge_deliveries(first: DataFrame, later: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS) -> DataFrame:
    """Upsert ``later`` into ``first``: one current row per claim id.

    A claim id present in ``later`` takes its latest row from ``later``;
    otherwise its latest row from ``first``.  Claims only in ``first`` are
    kept.  Only ``columns`` are read; ``claim_id`` and ``submitted_ts`` must be
    among them.  Merging the output again with the same ``later`` gives the same
    rows, so reruns are idempotent.
    """
    cols = list(columns)
    stacked = (first.select(*cols, F.lit(0).alias("_delivery"))
               .unionByName(later.select(*cols, F.lit(1).alias("_delivery"))))
    return _latest_by(stacked, ["_delivery", "submitted_ts"], cols)


def delivery_changes(first: DataFrame, later: DataFrame) -> DataFrame:
    """Per claim id in both deliveries: the columns whose latest values differ
    (null equal to null), whether a pending payment is now paid, and the
    change in the approved amount."""
    old = latest_per_claim(first.select(*CLAIM_COLUMNS))
    new = latest_per_claim(later.select(*CLAIM_COLUMNS))
    o = old.select("claim_id", *[F.col(c).alias(f"o_{c}") for c in COMPARED_COLUMNS])
    n = new.select("claim_id", *[F.col(c).alias(f"n_{c}") for c in COMPARED_COLUMNS])
    both = o.join(n, "claim_id")
    changed = F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                        for c in COMPARED_COLUMNS])
    return both.select(
        "claim_id",
        F.array_sort(F.filter(changed, lambda x: x.isNotNull())).alias("changed_columns"),
        (F.col("o_paid_raw").eqNullSafe(F.lit("pending"))
         & ~F.col("n_paid_raw").eqNullSafe(F.lit("pending"))).alias("paid_now"),
        (F.col("n_approved_amount") - F.col("o_approved_amount")).cast("decimal(19,2)")
        .alias("approved_delta"))
