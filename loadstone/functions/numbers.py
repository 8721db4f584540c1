"""Predicates and aggregates for numbers that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above every other double."""
    return F.abs(number) < float("inf")


def is_finite_positive(number: Column) -> Column:
    """Check whether a double is finite and positive, as required for a price."""
    return (number > 0) & (number < float("inf"))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )
