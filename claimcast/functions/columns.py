"""Column expressions shared by the jobs.

Every function returns a built-in Spark ``Column`` so the work stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export writes for a missing value; such cells are read as null.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Plan code to geographic coverage of the plan.
COVERAGE_BY_PLAN = {"M-001": "Worldwide", "M-002": "Asia", "M-003": "Domestic"}

# Claim codes that mark a cashless settlement and an inpatient stay.
CASHLESS_CODE = "C"
INPATIENT_CODE = "IP"

# Diagnosis category given to a claim without a diagnosis code (the text "nan"
# cut to its first character).
MISSING_CATEGORY = "n"

# Age band edges in years; bands are left-closed and the last is open-ended.
AGE_BAND_EDGES = (0, 18, 30, 45, 60)

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_YEAR = 365.25

_COMPACT_DATE = r"^[0-9]{8}$"
_PAYMENT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column) -> Column:
    """Null for the missing-value tokens of ``NULL_TOKENS`` (exact match)."""
    c = col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def parse_compact_date(c: str | Column, what: str = "date") -> Column:
    """``yyyyMMdd`` text to a date; null stays null, malformed text fails the job."""
    c = col(c).cast("string")
    parsed = F.try_to_date(c, "yyyyMMdd")
    valid = c.rlike(_COMPACT_DATE) & parsed.isNotNull()
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(valid, parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"malformed yyyyMMdd {what}: "), c))
                       .cast("date")))


def parse_payment_ts(c: str | Column) -> Column:
    """Payment text to a zone-less timestamp, or null when it is not a real
    ``yyyy-MM-dd`` date, optionally followed by ``HH:mm:ss`` and a fraction."""
    c = col(c)
    return F.when(c.rlike(_PAYMENT_TEXT), c.try_cast("timestamp_ntz"))


def claim_month(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def stay_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored, exact to the microsecond.

    23:00 to 01:00 next day is 0 and one hour backwards is -1.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def flag_equals(c: str | Column, value: str) -> Column:
    """1 when the text is exactly ``value``, else 0 (null gives 0)."""
    return col(c).eqNullSafe(F.lit(value)).cast("int")


def coverage_region(plan: str | Column) -> Column:
    """Coverage of a plan code by exact match; other codes give null."""
    plan = col(plan)
    expr = None
    for code, region in COVERAGE_BY_PLAN.items():
        expr = (F.when(plan == code, F.lit(region)) if expr is None
                else expr.when(plan == code, F.lit(region)))
    return expr


def icd_category(icd: str | Column) -> Column:
    """First character of the diagnosis code as stored; a missing code gives 'n'."""
    return F.coalesce(F.substring(col(icd), 1, 1), F.lit(MISSING_CATEGORY))


def age_years(birth: str | Column, at: str | Column) -> Column:
    """Days from birth to ``at`` divided by 365.25, unrounded."""
    return F.datediff(col(at), col(birth)) / F.lit(DAYS_PER_YEAR)


def age_band(age: str | Column, edges: Sequence[float] = AGE_BAND_EDGES) -> Column:
    """Left-closed band label such as '18-30'; the last band is '60+'.

    A negative or null age gives null.
    """
    age = col(age)
    expr = None
    bounds = list(edges)
    for i, lo in enumerate(bounds):
        label = f"{lo}-{bounds[i + 1]}" if i + 1 < len(bounds) else f"{lo}+"
        cond = age >= lo if i + 1 == len(bounds) else (age >= lo) & (age < bounds[i + 1])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """``num / den`` as double; division by zero or null gives ``default``."""
    ratio = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def month_sin(month_num: str | Column, period: int = 12) -> Column:
    return F.sin(F.lit(2 * math.pi) * col(month_num) / F.lit(period))


def month_cos(month_num: str | Column, period: int = 12) -> Column:
    return F.cos(F.lit(2 * math.pi) * col(month_num) / F.lit(period))


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Scale, round half to even, unscale: how NumPy rounds a float."""
    factor = float(10 ** scale)
    return F.rint(col(c) * F.lit(factor)) / F.lit(factor)


def clamp_non_negative(c: str | Column) -> Column:
    return F.greatest(F.lit(0.0), col(c).cast("double"))


def period_id(month: str | Column, metric: str) -> Column:
    """Output id such as ``2025_08_Claim_Frequency``."""
    return F.concat(F.date_format(col(month), "yyyy_MM"), F.lit("_" + metric))
