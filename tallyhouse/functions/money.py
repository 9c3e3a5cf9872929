"""Exact decimal arithmetic. Results are rounded once, to cents, with ties rounded away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, try_mod, when, zeroifnull
from pyspark.sql.types import DecimalType

from tallyhouse.schema import TOTAL

CENT = Decimal("0.01")
EXACT_DECIMAL_TYPE = DecimalType(38, 8)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return zeroifnull(total(amount))


def mean(amount: Column | str) -> Column:
    """Return a group's mean as a double. `avg` would round a decimal mean to the input scale plus four."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def rounded_mean(amount: Column | str) -> Column:
    """Return a group's mean, rounded once to two decimal places."""
    return rounded_quotient(F.sum(amount), count(amount))


def rounded_quotient(amount: Column, divisor: Column) -> Column:
    """Return `amount / divisor` rounded to cents, or null if the divisor is zero.

    Spark rounds a high-precision quotient to six decimal places, so double rounding would turn 0.0049996 into 0.01.
    Subtracting the remainder first truncates the quotient exactly to three places, which is all that rounding needs.
    """
    remainder = try_mod(amount, divisor * (CENT / 10))
    return F.round(try_divide(amount - remainder, divisor), 2)


def ceiled_quotient(amount: Column, divisor: Column) -> Column:
    """Return `amount / divisor` rounded up to whole cents. `divisor` must be positive."""
    remainder = try_mod(amount, divisor * CENT)
    return try_divide(amount - remainder, divisor) + when(
        remainder > 0, CENT
    ).otherwise(0)


def per_capita_amount(amount: Column, headcount: Column) -> Column:
    """Return `amount / headcount` rounded to cents, or 0 if the headcount is zero."""
    return (
        when(headcount == 0, 0)
        .otherwise(rounded_quotient(amount, headcount))
        .cast(TOTAL)
    )


def exact_product(amount: Column, rate: Column) -> Column:
    """`amount * rate` with all eight places, even for a `decimal(38,2)` amount.

    Spark gives a product of such wide operands only six places, so units and cents are multiplied apart.
    """
    fractional_part = (amount % 1).cast(DecimalType(2, 2))
    integer_part = (amount - fractional_part).cast(DecimalType(30, 0))
    return (
        (integer_part * rate).cast(DecimalType(37, 8)) + fractional_part * rate
    ).cast(EXACT_DECIMAL_TYPE)
