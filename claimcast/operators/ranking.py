"""Exact ranks and order statistics without gathering a group in one task.

Rows are range-partitioned on (group, order) and sorted within partitions;
``monotonically_increasing_id`` then carries each row's partition and
position, and a small table of per-partition counts (at most partitions +
groups rows) turns local positions into positions within the group.  A hot
group spreads over as many partitions as its values need.  Quantiles count
equal values before the shuffle, so one frequent value is a single row there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _range_placed(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned by group and order, with each row's partition (``_part``)
    and its position there (``_pos``)."""
    full_order = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n_parts, *full_order)
                 .sortWithinPartitions(*full_order)
                 .withColumn("_mid", F.monotonically_increasing_id()))
    # Freeze the ids: a recomputed range partitioning could place rows differently.
    ensure_checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    return (ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
                   .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)).drop("_mid"))


def _join_offsets(placed: DataFrame, per_part: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``_before`` and ``_total``: the sum of ``_held`` over the group's earlier
    partitions, and over all of them."""
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*[F.col(g).alias(f"_o_{g}") for g in group_cols], F.col("_part").alias("_o_part"),
                              *[c for c in per_part.columns if c not in ("_part", "_held", *group_cols)],
                              F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
                              F.sum("_held").over(group).alias("_total"))
    cond = [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols] + [F.col("_part") == F.col("_o_part")]
    return placed.join(offsets, cond)


def positions_within_groups(df: DataFrame, group_cols: Sequence[str],
                            order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group when
    the group is sorted by ``order``."""
    placed = _range_placed(df, group_cols, order)
    per_part = placed.groupBy(*group_cols, "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_held"))
    pos = (F.col("_before") + F.col("_pos") - F.col("_first")).cast("bigint")
    return _join_offsets(placed, per_part, group_cols).select(*df.columns, pos.alias(name))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between the order
    statistics at position p*(n-1) (0-based), over non-null values.

    Returns one row per group with one column per entry of ``probs``.
    """
    group_cols = list(group_cols)
    counted = (df.filter(F.col(value).isNotNull())
                 .groupBy(*group_cols, F.col(value).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_c")))
    placed = _range_placed(counted, group_cols, [F.col("_x").asc()])
    per_part = placed.groupBy(*group_cols, "_part").agg(F.sum("_c").alias("_held"))
    up_to = F.sum("_c").over(Window.partitionBy(*group_cols, "_part").orderBy("_pos"))
    ranked = _join_offsets(placed.withColumn("_up_to", up_to), per_part, group_cols)
    end = F.col("_before") + F.col("_up_to")

    def at_rank(rank: Column) -> Column:
        """The value that holds this 0-based rank of its group."""
        return F.max(F.when((rank < end) & (rank >= end - F.col("_c")), F.col("_x")))

    def position(n: str, p: float) -> Column:
        return F.lit(float(p)) * (F.col(n) - 1)

    picked = ranked.groupBy(*group_cols).agg(
        F.max("_total").alias("_n"),
        *[at_rank(F.floor(position("_total", p))).alias(f"_lo_{name}") for name, p in probs.items()],
        *[at_rank(F.ceil(position("_total", p))).alias(f"_hi_{name}") for name, p in probs.items()])
    return picked.select(*group_cols, *[
        (F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))
         * (position("_n", p) - F.floor(position("_n", p)))).alias(name) for name, p in probs.items()])
