"""Data quality rules shared by batch jobs, streams and audits.

The rules give the same result before and after cleaning, so raw rows can be validated directly.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from orderlake.schemas import QUALITY_COLUMNS
from orderlake.settings import AllowedValues

REJECT_REASONS = ("missing_keys", "invalid_measures", "invalid_enums", "null_enum")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def has_required_keys() -> Column:
    """Check that order, customer and product ids and event time are non-null. Only the order id must be non-blank."""
    keys_not_null = all_of(
        map(isnotnull, ("order_id", "customer_id", "product_id", "event_time"))
    )
    return keys_not_null & (trim("order_id") != "")


def has_valid_measures() -> Column:
    """Check that quantity is at least 1 and price is non-negative. Prices of zero, NaN and positive infinity pass."""
    min_values = {"quantity": 1, "unit_price": 0}
    return all_of(
        isnotnull(name) & (col(name) >= min_value)
        for name, min_value in min_values.items()
    )


def is_allowed_value(field: str, values: Iterable[str]) -> Column:
    """Check whether ``field`` is in ``values``, ignoring case and surrounding spaces. Null if the field is null."""
    allowed_values = sorted(set(values))
    # Most rows match exactly, which short-circuits the normalized comparison.
    return col(field).isin(allowed_values) | lower(trim(field)).isin(
        [value.lower() for value in allowed_values]
    )


@cache
def requirements(allowed: AllowedValues) -> Mapping[str, Column]:
    """Return the validation rules in order of precedence, keyed by failure reason."""
    return {
        "missing_keys": has_required_keys(),
        "invalid_measures": has_valid_measures(),
        "invalid_enums": all_of(
            is_allowed_value(field, values)
            for field, values in allowed.by_field().items()
        ),
    }


@cache
def verdict_columns(allowed: AllowedValues) -> dict[str, Column]:
    """Return one ``dq_`` flag per rule, ``is_valid``, and the first failure as ``dq_reason``.

    A null status, channel or currency makes its allowed-value check null. On an otherwise valid row this leaves
    ``is_valid`` null, so select rejected rows with :func:`reject_reason` rather than ``~is_valid``.
    """
    rules = requirements(allowed)
    return {
        **{f"dq_{reason}": ~condition for reason, condition in rules.items()},
        "is_valid": all_of(rules.values()),
        "dq_reason": _first_failure_reason(rules),
    }


@cache
def passing_verdict() -> dict[str, Column]:
    """Return the :func:`verdict_columns` values for a valid row as literals, which do not need to be shuffled."""
    flags = dict.fromkeys(QUALITY_COLUMNS, lit(False))
    return {**flags, "is_valid": lit(True), "dq_reason": lit(None).cast("string")}


@cache
def reject_reason(allowed: AllowedValues) -> Column:
    """Return one of ``REJECT_REASONS`` for a row rejected from silver, or null for an accepted row."""
    rules = requirements(allowed)
    return _first_failure_reason(
        {**rules, "null_enum": rules["invalid_enums"].isNotNull()}
    )


def reason_counts(reason_column: str = "reject_reason") -> list[Column]:
    """Return aggregate expressions that count all rows, rows per reject reason, and valid rows."""
    return [
        count("*").alias("row_count"),
        *(count_if(col(reason_column) == name).alias(name) for name in REJECT_REASONS),
        count_if(isnull(reason_column)).alias("valid_rows"),
    ]


def _first_failure_reason(rules: Mapping[str, Column]) -> Column:
    return coalesce(*(when(~condition, reason) for reason, condition in rules.items()))
