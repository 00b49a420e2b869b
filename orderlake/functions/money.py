"""Monetary arithmetic that is deterministic regardless of row order or partitioning.

Amounts are summed as whole cents stored in doubles. The sums are exact up to 2**53 cents (90 trillion
units) per group, cannot overflow, and propagate NaN or infinite amounts to the total instead of hiding them.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when


@cache
def line_amount() -> Column:
    """Return quantity times unit price, rounded half up to cents, or null if either is null."""
    return F.round(col("quantity") * col("unit_price"), 2)


@cache
def cents(amount: str = "gross_amount") -> Column:
    return rint(col(amount) * 100)


def total(amount: str = "gross_amount", where: Column | None = None) -> Column:
    """Sum the amounts in a group, optionally filtered by ``where``. Return zero if there are none."""
    amount_cents = cents(amount) if where is None else when(where, cents(amount))
    return coalesce(F.sum(amount_cents), lit(0.0)) / 100


@cache
def mean(amount: str = "gross_amount") -> Column:
    """Return the exact mean of the amounts in a group, rounded half up to cents."""
    return F.round(try_divide(F.sum(cents(amount)), count(amount))) / 100


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is finite. False for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def has_finite_amount() -> Column:
    """Check whether ``gross_amount`` is a finite number of cents, and therefore safe to include in a sum."""
    return is_finite(cents())
