"""Policy-side operators: preparation, label codes, per-policy resolution.

The policy file may repeat a policy number, exactly or with a different plan
or domicile.  ``resolve_policy_attributes`` turns it into one row per policy
with an attribute kept only where all of the policy's rows agree, which is
what every claim-to-policy lookup uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions.columns import (
    age_years,
    coverage_region,
    parse_compact_date,
)
from claimcast.operators.ranking import positions_within_groups
from claimcast.operators.skew import skew_safe_join

LABEL_COLUMNS = ("gender", "plan_code", "domicile")


def resolve_policy_attributes(policies: DataFrame, columns: Sequence[str],
                              keep_counts: bool = False) -> DataFrame:
    """One row per ``policy_id``; each column keeps its value only when every
    row of that policy holds the same value (null counts as a value), else null.

    One object-hash aggregation with map-side combine: each policy keeps the
    set of its distinct values, which stays tiny however many rows a policy
    number repeats (a min/max over text would force a sort-based aggregate).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.collect_set(c).alias(f"_set_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = policies.groupBy("policy_id").agg(*aggs)
    agreed = [F.when((F.size(f"_set_{c}") == 1) & (F.col(f"_n_{c}") == F.col("_rows")),
                     F.col(f"_set_{c}")[0]).alias(c)
              for c in columns]
    out = [F.col("policy_id"), *agreed]
    if keep_counts:
        out.append(F.col("_rows").alias("records"))
    return grouped.select(*out)


def with_age_and_coverage(df: DataFrame, birth_raw: str = "birth_raw",
                          effective_raw: str = "effective_raw",
                          plan: str = "plan_code") -> DataFrame:
    """Add parsed dates, age at policy start and plan coverage region."""
    return (df.withColumn("birth_date", parse_compact_date(birth_raw, "birth date"))
              .withColumn("effective_date", parse_compact_date(effective_raw, "policy start"))
              .withColumn("age", age_years("birth_date", "effective_date"))
              .withColumn("coverage", coverage_region(plan)))


def label_codes(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Sorted integer codes for the distinct values of each column.

    Returns ``column_name, value, code``: code is the 0-based rank of the exact
    text in ascending code-point order, with null after every value.

    The ranking is distributed (``positions_within_groups``), so no single
    task ever holds a whole dictionary.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    distinct = df.select(pairs.alias("p")).select("p.*").distinct()
    ranked = positions_within_groups(distinct, ["column_name"], [F.asc_nulls_last("value")], "code")
    return ranked.select("column_name", "value", F.col("code").cast("int").alias("code"))


def apply_label_codes(df: DataFrame, codes: DataFrame,
                      columns: Sequence[str] = LABEL_COLUMNS, suffix: str = "_code") -> DataFrame:
    """Join each column's code onto ``df`` (null-safe on the value).

    The dictionaries are small next to the rows; Spark's size-checked join
    selection (and AQE at run time) broadcasts them when they fit.
    """
    out = df
    for c in columns:
        d = (codes.filter(F.col("column_name") == c)
                  .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")))
        out = out.join(d, F.col(c).eqNullSafe(F.col(f"_v_{c}")), "left").drop(f"_v_{c}")
    return out


def prepare_policies(policies: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Policy rows with dates, age at policy start, label codes and coverage."""
    base = with_age_and_coverage(policies)
    codes = label_codes(policies, columns)
    coded = apply_label_codes(base, codes, columns)
    return coded.select(
        "policy_id", "birth_date", "effective_date", "gender", "plan_code", "domicile", "age",
        *[f"{c}_code" for c in columns], "coverage")


def policy_dimension(policies: DataFrame) -> DataFrame:
    """One row per policy number.

    Attributes are kept where all of the number's rows agree (null equal to
    null), else null; ``records`` counts its rows and ``conflicting`` is true
    when those rows are not all identical.
    """
    cols = ["birth_raw", "effective_raw", "gender", "plan_code", "domicile"]
    resolved = resolve_policy_attributes(policies, cols, keep_counts=True)
    distinct_rows = (policies.distinct().groupBy("policy_id")
                             .agg(F.count(F.lit(1)).alias("_distinct")))
    return (resolved.join(distinct_rows, "policy_id")
                    .select("policy_id",
                            parse_compact_date("birth_raw", "birth date").alias("birth_date"),
                            parse_compact_date("effective_raw", "policy start").alias("effective_date"),
                            "gender", "plan_code", "domicile", "records",
                            (F.col("_distinct") > 1).alias("conflicting")))


def conflicting_policy_records(policies: DataFrame) -> DataFrame:
    """Policy numbers with more than one distinct row, with their variants."""
    distinct = policies.distinct()
    per_id = distinct.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("plan_code")).alias("plan_codes"),
        F.array_sort(F.collect_set("domicile")).alias("domiciles"))
    rows = policies.groupBy("policy_id").agg(F.count(F.lit(1)).alias("rows"))
    return (per_id.filter(F.col("distinct_rows") > 1)
                  .join(rows, "policy_id")
                  .select("policy_id", "rows", "distinct_rows", "plan_codes", "domiciles"))


def attach_policy(claims: DataFrame, policies: DataFrame,
                  columns: Sequence[str] = ("plan_code", "gender", "domicile", "birth_raw",
                                            "effective_raw")) -> DataFrame:
    """Claims with the agreed attributes of their policy, plus ``policy_found``.

    Unmatched claims are kept with null attributes.  The lookup side has one
    row per policy; the claims of very large (group) policies are spread
    over many tasks by a salt on the claim id (``skew_safe_join``).
    """
    resolved = resolve_policy_attributes(policies, list(columns)).withColumn("policy_found", F.lit(True))
    joined = skew_safe_join(claims, resolved, "policy_id", "left", spread_by=["claim_id"])
    return joined.withColumn("policy_found", F.coalesce(F.col("policy_found"), F.lit(False)))


def disagreeing_policy_ids(policies: DataFrame,
                           columns: Sequence[str] = ("plan_code", "gender", "domicile",
                                                     "birth_raw", "effective_raw")) -> DataFrame:
    """Policy numbers whose rows disagree in at least one of ``columns``."""
    distinct = policies.select("policy_id", *columns).distinct()
    return (distinct.groupBy("policy_id").agg(F.count(F.lit(1)).alias("variants"))
                    .filter(F.col("variants") > 1))
