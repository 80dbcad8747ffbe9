"""Exact sums, means and percentages. Amounts stay decimal, so results do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def item_revenue() -> Column:
    """Return the revenue of an order item: price plus freight, or 0 if either is null."""
    return F.coalesce(F.col("price") + F.col("freight_value"), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts or amounts to 18 decimal places, returning null on division by zero.

    Unlike a double, this is precise enough to distinguish an exact rounding tie such as 52.345 from a near tie.
    """
    return F.try_divide(numerator.cast(MONEY), denominator.cast(MONEY))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounded half to even to two decimal places."""
    return F.bround(exact_ratio(total, count), 2).cast("double")


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even to two decimal places."""
    return (F.bround(exact_ratio(part, total), 4) * 100).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))
