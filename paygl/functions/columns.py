"""Column expressions shared by the payroll plans.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(19, 2)
RATE = T.DecimalType(7, 4)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text is NULL, as in the source system."""
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters of a text segment; empty text is NULL."""
    return F.substring(blank_to_null(c), 1, n)


def rate(c: str | Column) -> Column:
    """A percentage held as text: trimmed and read as decimal(7,4).

    NULL or empty text is 0; text that is not a number is NULL.
    """
    t = F.trim(col(c))
    return (F.when(t.isNull() | (t == ""), F.lit(0).cast(RATE))
            .otherwise(t.try_cast(RATE)))


def amount(c: str | Column) -> Column:
    """Cast to the output money type decimal(19,2)."""
    return col(c).cast(AMOUNT)


def distribution_sign(value: str | Column, flag: str | Column) -> Column:
    """'D' is positive, anything else (NULL included) negative."""
    v, f = col(value), col(flag)
    return F.when(f == "D", v).otherwise(-v)


def debit_positive(value: str | Column, flag: str | Column) -> Column:
    """'C' is negative, anything else (NULL included) positive."""
    v, f = col(value), col(flag)
    return F.when(f == "C", -v).otherwise(v)


def credit_positive(value: str | Column, flag: str | Column) -> Column:
    """'D' is negative, anything else (NULL included) positive."""
    v, f = col(value), col(flag)
    return F.when(f == "D", -v).otherwise(v)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def month_index(c: str | Column) -> Column:
    """Calendar months since year 0, for whole-month differences."""
    c = col(c)
    return F.year(c) * 12 + F.month(c)


def sum_money_where(cond: Column, c: str | Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, col(c))), F.lit(0)).cast(AMOUNT)


def round_money(c: str | Column) -> Column:
    """Round half away from zero to cents (decimal ROUND_HALF_UP)."""
    return F.round(col(c), 2).cast(AMOUNT)


def zero_filled_amount(c: str | Column) -> Column:
    """Absolute amount as 17 zero-filled digits, a point and 2 decimals (20 characters)."""
    return F.lpad(F.abs(round_money(c)).cast("string"), 20, "0")


def minimal_number_text(c: str | Column) -> Column:
    """A decimal as the shortest text: no trailing zeros, no zero before the point.

    100.00 -> '100', 100.50 -> '100.5', 0.50 -> '.5', -0.50 -> '-.5', 0 -> '0'.
    """
    s = col(c).cast("string")
    no_trailing = F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)
    no_lead = F.regexp_replace(no_trailing, r"^(-?)0\.", "$1.")
    return F.when(no_lead == "", F.lit("0")).when(no_lead == "-", F.lit("0")).otherwise(no_lead)


def fixed_text(c: str | Column, width: int) -> Column:
    """Text cut and right-padded with blanks to exactly ``width`` characters; NULL is blanks."""
    return F.rpad(F.coalesce(col(c), F.lit("")), width, " ")
