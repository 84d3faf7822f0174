"""Joins that stay balanced when a few keys hold a large share of the rows.

One group policy can carry a large fraction of all claims.  A claim-grain
shuffle join would send all of that policy's claims to one task.  Here, the
keys holding at least ``1 / max_hot`` of the fact rows are found with one
partial aggregation over the key column alone, kept for both join sides.  There can be at most
``max_hot`` such keys, so they are a broadcast of proven size.

The join itself is salted: a fact row of a hot key or without a key gets a salt
in ``[0, salts)`` from a hash of the row, every other row gets salt 0, and the
dimension rows of the hot keys are repeated once per salt.  One join on
(key, salt) then spreads each hot key over ``salts`` partitions.  The dimension side grows by at most
``max_hot * (salts - 1)`` rows.  Spark still picks the join strategy by
size, and AQE can still split what remains uneven.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.session import ensure_checkpoint_dir

DEFAULT_MAX_HOT = 1000
SALT = "_salt"
_HOT = "_hot"


def hot_keys(fact: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Keys holding at least 1/max_hot of the fact rows: at most ``max_hot`` rows."""
    ensure_checkpoint_dir(fact.sparkSession)
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("_n") >= max(1.0, total / max_hot)).select(key)


def _default_salts(fact: DataFrame) -> int:
    return max(1, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_hot: int = DEFAULT_MAX_HOT, salts: int | None = None,
                   spread_by: Sequence[str] | None = None, hot: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys spread by a salt.

    ``dim`` must hold at most one row per key (as a resolved dimension does).
    Supported ``how``: inner, left, left_semi, left_anti.  ``salts`` defaults
    to the session's shuffle partition count.  ``spread_by`` names the fact
    columns whose hash picks a hot row's salt (a row id is enough); it
    defaults to all fact columns, which makes the scan read all of them.
    ``hot`` is a short list of hot keys, where the caller has counted them already.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    n = salts or _default_salts(fact)
    hot = F.broadcast((hot_keys(fact, key, max_hot) if hot is None else hot.select(key)).withColumn(_HOT, F.lit(True)))
    # The salt depends only on the row's values, so a retried task salts alike.
    row_hash = F.xxhash64(*[F.col(c) for c in (spread_by or fact.columns)])
    salted_fact = (fact.join(hot, key, "left")
                       .withColumn(SALT, F.when(F.col(_HOT) | F.col(key).isNull(), F.pmod(row_hash, F.lit(n)))
                                          .otherwise(F.lit(0).cast("long")))
                       .select(*fact.columns, SALT))
    salt_values = F.when(F.col(_HOT), F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) \
                   .otherwise(F.array(F.lit(0).cast("long")))
    salted_dim = (dim.join(hot, key, "left")
                     .select(*dim.columns, F.explode(salt_values).alias(SALT)))
    return salted_fact.join(salted_dim, [key, SALT], how).drop(SALT)
