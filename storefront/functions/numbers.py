"""Ratios and means, rounded half away from zero from their exact values.

Monetary amounts stay decimal until the final step, so results don't depend on row order.
A zero or null divisor returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullif,
    try_divide,
)

_OPERAND_TYPE = "decimal(30,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def exact_ratio(dividend: Column | str, divisor: Column | str, decimals: int) -> Column:
    """Divide counts or monetary amounts, returning a decimal rounded to ``decimals`` places.

    Decimal division already rounds, and double rounding can push a value just below a half the
    wrong way. To avoid this, integer division truncates the quotient after one extra digit.
    """
    scale = decimals + 1
    scaled_quotient = call_function(
        "div",
        as_column(dividend).cast(_OPERAND_TYPE) * 10**scale,
        nullif(as_column(divisor).cast(_OPERAND_TYPE), lit(0)),
    )
    return F.round(scaled_quotient * lit(Decimal(1).scaleb(-scale)), decimals)


def ratio(
    dividend: Column | str, divisor: Column | str, decimals: int | None = None
) -> Column:
    """Return the quotient as a double, unrounded if ``decimals`` is None."""
    if decimals is None:
        return try_divide(
            as_column(dividend).cast("double"), as_column(divisor).cast("double")
        )
    return exact_ratio(dividend, divisor, decimals).cast("double")


def percent(
    part: Column | str, whole: Column | str, decimals: int | None = None
) -> Column:
    return ratio(as_column(part) * 100, whole, decimals)


def percent_of_total(column_name: str, decimals: int = 1) -> Column:
    """Return each row's percentage of the column total. Uses one partition: final reports only."""
    return percent(column_name, F.sum(column_name).over(Window.partitionBy()), decimals)


def mean(value: Column | str, decimals: int | None = 2) -> Column:
    """Aggregate function: return the mean of the non-null values."""
    return ratio(F.sum(value), count(value), decimals)


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def to_dollars(amount: Column | str, decimals: int = 2) -> Column:
    """Round a decimal amount and cast it to double for reporting."""
    return F.round(amount, decimals).cast("double")
