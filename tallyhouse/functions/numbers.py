"""Exact monetary arithmetic and ratio helpers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    count,
    count_if,
    lit,
    nullif,
    pmod,
    try_divide,
    when,
)

from tallyhouse.functions.columns import as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def exact(number: str | int | float) -> Column:
    """Create a decimal literal to avoid floating-point arithmetic."""
    return lit(Decimal(str(number)))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum values, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value))


def money_total(value: Column | str) -> Column:
    """Sum monetary amounts, returning 0 for empty or all-null input."""
    return total(value).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean(value: Column | str) -> Column:
    """Compute a floating-point mean from the exact sum, since ``avg`` rounds decimals."""
    return safe_divide(F.sum(value), count(value))


def share(condition: Column | str, among: Column | str | None = None) -> Column:
    """Compute the fraction of a group's rows matching ``condition``, optionally limited to rows matching ``among``."""
    if among is None:
        return safe_divide(count_if(condition), count("*"))
    return safe_divide(
        count_if(as_column(condition) & as_column(among)), count_if(among)
    )


def growth(current: Column | str, previous: Column | str) -> Column:
    """Compute the relative change, returning null if ``previous`` is 0 or null."""
    return safe_divide(current, previous) - 1


def whole(amount: Column) -> Column:
    """Round an amount half up to whole currency units."""
    return F.round(amount, 0).cast(MONEY_TOTAL_TYPE)


def divide_half_up(numerator: Column, denominator: Column, scale: int = 0) -> Column:
    """Divide decimals and round half up to ``scale`` decimal places, returning null if the denominator is 0.

    Decimal division rounds implicitly, which can turn x.4999996 into x.5 before the final rounding. Subtracting the
    remainder first makes the division exact and avoids double rounding.
    """
    scaled = F.abs(numerator) * 10**scale
    divisor = nullif(F.abs(denominator), lit(0))
    remainder = scaled % divisor
    quotient = ((scaled - remainder) / divisor).cast("decimal(28,0)") + (
        remainder * 2 >= divisor
    ).cast("int")
    signed_quotient = when((numerator < 0) != (denominator < 0), -quotient).otherwise(
        quotient
    )
    return (signed_quotient * lit(Decimal(1).scaleb(-scale))).cast(MONEY_TOTAL_TYPE)


def floor_div(numerator: Column | str, denominator: Column | int) -> Column:
    """Perform floor division without floating point. The denominator must be positive."""
    numerator = as_column(numerator)
    return call_function(
        "div", numerator - pmod(numerator, denominator), lit(denominator)
    )


def ceil_div(numerator: Column | str, denominator: Column | int) -> Column:
    """Perform ceiling division without floating point. The denominator must be positive."""
    return -floor_div(-as_column(numerator), denominator)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute a percentage of an amount, rounding half up to whole currency units before any precision is lost."""
    return (F.round(amount * percent, -2) * exact("0.01")).cast(MONEY_TOTAL_TYPE)


def sum_amounts(amounts: Column) -> Column:
    """Sum an array of monetary amounts, treating null elements as 0."""
    zero = lit(0).cast(MONEY_TOTAL_TYPE)
    return aggregate(
        amounts,
        zero,
        lambda acc, amount: (acc + or_zero(amount)).cast(MONEY_TOTAL_TYPE),
    )
